"""Column builders: typed views over document fields, number parsing, keyword
matching and latest-report selection. Each returns a ``Column`` that stays
inside the JVM, so the rules compile into one projection."""
