import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, extra int"


@pytest.fixture(scope="session")
def rows():
    """Made-up documents with copies, near copies, shared passages, repeated lines and odd rows.

    ``n_words`` clashes with a column that operators add.
    """
    draw = random.Random(7)
    vocabulary = {lang: ["".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(400)] for lang, parts in {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "en", "ei", "br"]}.items()}
    passage = " ".join(draw.choices(vocabulary["aa"], k=60))
    lines = "\n".join(" ".join(draw.choices(vocabulary["bb"], k=6)) for _ in range(30))
    texts = []
    for k in range(60):
        lang = ("aa", "bb")[k % 2]
        text = "\n".join(" ".join(draw.choices(vocabulary[lang], k=draw.randint(3, 12))) for _ in range(draw.randint(1, 12)))
        if k % 10 == 3:
            text = f"{text} {passage} end"
        if k % 10 == 4:
            text = f"{text}\n{lines}\n{text}"
        texts.append((k, text, lang, f"s{k % 3}"))
    texts += [(k + 60, texts[5][1], "bb", "s0") for k in range(8)]
    texts += [(k + 70, f"{texts[6][1]} Word{k}", "aa", "s0") for k in range(4)]
    texts += [(80, None, "aa", None), (81, "", None, "s1"), (82, " \n\t ", "bb", "s1"), (83, "12 34 !!", "aa", "s2"), (84, "one", None, None)]
    texts += [(85, " ".join(draw.choices(vocabulary["aa"], k=20_000)), "aa", "s9"), (86, "Ünï çödé x ÀB", "bb", "s\U0001f600")]
    return [(*row, "old", 1) for row in texts]


@pytest.fixture(scope="session")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
