"""Identify the language of texts by cross-parsing against labelled samples.

The labelled sample of each language is held as a suffix automaton, which tells in one walk how
far a text can go on with what is known from that sample, across words too. A text is cut into
phrases, each the longest match from where the last one ended. The better a sample fits, the
longer the matches: the language that needs the fewest phrases for each letter wins.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, functions as F

from bedside.llm.tables import map_texts

#: Characters of sample text for each language, from one document, and for all languages together. With more
#: languages each gets a smaller sample, so that their automata fit into a worker's memory.
SAMPLE_CHARS = 30_000
PIECE_CHARS = 1_000
ALL_SAMPLE_CHARS = 600_000
#: Language of texts without letters.
UNDETERMINED = "und"
#: Characters that are parsed before phrases are compared with those of the best language so far.
STRETCH = 300

_LETTERS = re.compile(r"[^\W\d_]+")


def letters(text: str) -> str:
    """The words of a text in lower case, with a space around each."""
    return " ".join(["", *_LETTERS.findall(text.lower()), ""])


def sample_languages(labelled: DataFrame, sample_chars: int = SAMPLE_CHARS, piece_chars: int = PIECE_CHARS) -> dict[str, str]:
    """Draw a bounded sample of text for each language from ``labelled`` (``text``, ``lang``).

    Rows without text or language are left out. Each distinct text counts once, and hashes of the
    texts decide which are drawn, so runs agree. At most ``sample_chars`` characters of each language reach the
    driver, and ``ALL_SAMPLE_CHARS`` together. Every language is learned.
    """
    texts = labelled.where("text is not null and lang is not null").select("lang", F.xxhash64("text").alias("hash"), F.substring("text", 1, piece_chars).alias("piece"))
    counts = texts.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n"), F.avg(F.length("piece")).alias("chars"))
    # One row for each language.
    sample_chars = max(1, min(sample_chars, ALL_SAMPLE_CHARS // max(1, counts.count())))
    share = F.least(F.lit(1.0), 2 * sample_chars / F.greatest(F.lit(1.0), F.col("n") * F.col("chars")))
    shares = counts.select(F.col("lang").alias("_lang"), F.floor(share * 2**30).alias("_upto"))
    drawn = texts.join(F.broadcast(shares), F.col("lang") == F.col("_lang")).where(F.pmod("hash", F.lit(2**30)) <= F.col("_upto"))
    samples: dict[str, str] = {}
    for row in sorted(drawn.select(*texts.columns).distinct().collect(), key=lambda r: (r.lang, r.hash)):
        sample = samples.get(row.lang, "")
        if len(sample) < sample_chars:
            samples[row.lang] = f"{sample} {row.piece}"[:sample_chars]
    return samples


def suffix_automaton(text: str) -> dict:
    """The start state of the smallest automaton that accepts every substring of ``text``.

    A state is a dict from the next character to the next state.
    """
    start: dict = {}
    states, lengths, links = [start], [0], [-1]
    last = 0
    for char in text:
        new = len(states)
        states.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        state = last
        while state >= 0 and char not in states[state]:
            states[state][char] = new
            state = links[state]
        if state >= 0:
            target = states[state][char]
            if lengths[target] == lengths[state] + 1:
                links[new] = target
            else:
                copy = len(states)
                states.append(dict(states[target]))
                lengths.append(lengths[state] + 1)
                links.append(links[target])
                links[target] = links[new] = copy
                while state >= 0 and states[state].get(char) == target:
                    states[state][char] = copy
                    state = links[state]
        last = new
    for state in states:
        for char, target in state.items():
            state[char] = states[target]
    return start


def walk(start: dict, state: dict, text: str) -> tuple[int, dict]:
    """Go on from ``state`` with longest matches: how many new ones start in the text, and the state at its end.

    An unknown character is a match of its own.
    """
    phrases = 0
    for char in text:
        following = state.get(char)
        if following is None:
            phrases += state is not start
            following = start.get(char, start)
            phrases += following is start
        state = following
    return phrases, state


class Parser:
    """Parses whole texts with the automaton of each language."""

    def __init__(self, samples: dict[str, str]) -> None:
        self.automata = {lang: suffix_automaton(letters(samples[lang])) for lang in sorted(samples)}

    def count_phrases(self, lang: str, text: str, most: float = math.inf) -> int:
        """Into how many longest matches of the language's sample the text falls; counting may end above ``most``."""
        start = state = self.automata[lang]
        phrases = 1
        for begin in range(0, len(text), STRETCH):
            begun, state = walk(start, state, text[begin : begin + STRETCH])
            phrases += begun
            if phrases > most + 1:
                break
        return phrases - (state is start)

    def identify(self, text: str) -> tuple[str, float]:
        text = letters(text)
        if not self.automata or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        # The likely language first: the others are given up once they need more phrases.
        look = text[:STRETCH]
        best = (math.inf, "")
        for lang in sorted(self.automata, key=lambda lang: self.count_phrases(lang, look)):
            best = min(best, (self.count_phrases(lang, text, best[0]), lang))
        return best[1], 1.0 - best[0] / len(text)


@lru_cache(maxsize=1)
def _parser(samples: tuple[tuple[str, str], ...]) -> Parser:
    return Parser(dict(samples))


def identify_languages(documents: DataFrame, samples: dict[str, str], keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each document from its whole text alone.

    ``samples`` has the text learned for each language. ``score`` tells how well the best one fits: near 0
    if hardly two characters in a row are known from it, near 1 if phrases are long. Null texts and
    texts without a letter are ``und`` with score 0, and so is every text without any sample. Equal
    phrase counts go to the first language by name. Rows that repeat are judged alike; long texts take
    time in proportion to their length and the number of languages.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(sorted(samples.items())))

    def compute(texts):
        parser = _parser(shared.value)
        found = [parser.identify((text or b"").decode("utf-8", "replace")) for text in texts]
        return [lang for lang, _ in found], [score for _, score in found]

    return map_texts(documents, "lang_pred string, score double", compute, keep)
