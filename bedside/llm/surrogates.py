"""Replace personal data in texts by surrogates of the same type and form.

A surrogate comes from a keyed permutation of all values of the same form: digits stay
digits, letters stay letters of their script and case, and separators stay. As it is a permutation,
two entities of a form never share a surrogate, and the same entity gets the same one in every
document, without a table that all tasks would have to share. Given names are permuted among
names of the same gender and script. A result that isn't allowed, such as a listed name
for an unlisted one, is permuted on until it is; that keeps surrogates distinct too.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain, takewhile

from pyspark.sql import DataFrame

from bedside.llm.tables import map_texts

ROUNDS = 6
DIGITS = "0123456789"
#: Letters that stand in for each other, by script. Letters in none of these stay as they are.
ALPHABETS = (
    DIGITS, "abcdefghijklmnopqrstuvwxyz", "àáâãäåæçèéêëìíîïñòóôõöøùúûüý", "āăąćčďđēęěğīłńňőřśşšťūůűźżž", "абвгдежзийклмнопрстуфхцчшщъыьэюя",
    "αβγδεζηθικλμνξοπρστυφχψω", "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
    # Chinese characters, Korean syllables, Hiragana and Katakana.
    *("".join(map(chr, range(first, last + 1))) for first, last in ((0x4E00, 0x9FA5), (0xAC00, 0xD7A3), (0x3042, 0x3093), (0x30A2, 0x30F3))),
)
_PLACE = {char: (alphabet, k) for alphabet in ALPHABETS for k, char in enumerate(alphabet)}

#: Given names by gender, for each script.
GIVEN_NAMES = {
    "f": (
        "aisha amina ana anaïs anna astrid camille carmen chiara chloé clara elena elizabeth emily emma eva fatima giulia hannah ines ingrid isabel "
        "jennifer jessica julia katarzyna lakshmi laura lucia lucía léa maria maría marie martha mary mei michelle ngozi nicole nina olivia patricia "
        "priya rosa sarah sofia sofía sunita susan teresa yuki zoe zoë zsófia".split(),
        "анна вера галина елена ирина мария нина ольга светлана татьяна".split(),
    ),
    "m": (
        "adam ahmed ali andrzej antonio arjun björn carlos charles daniel david diego felix francisco giovanni hans hassan henry hiroshi hugo ibrahim "
        "jacob james jean john jonas jorge joseph josé juan jürgen karl kofi louis lucas luis martin mehmet michael miguel mohamed mohammed muhammad "
        "omar oscar pablo paul pedro peter pierre rahul ravi richard robert stefan søren thomas tomasz wei william yusuf".split(),
        "александр андрей борис виктор дмитрий иван николай олег павел сергей".split(),
    ),
}
_LISTED = {name: names for lists in GIVEN_NAMES.values() for names in lists for name in names}

#: What may stand before a name, as the start of a word. Names are looked ahead at, as they may hold the next title.
_TITLE = re.compile(
    r"(?:Mrs?|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señora?|Sra?|Господин|Госпожа)\.?\x20(?=(?P<name>[^\W\d_][^\W\d_]+(?:[ -][^\W\d_][^\W\d_]+){0,2}))"
)
#: A listed given name and the words after it, as the start of a word.
_GIVEN = re.compile(rf"(?P<given>{'|'.join(form for name in _LISTED for form in (name.capitalize(), name.upper()))})(?=(?P<name>(?:[ -][^\W\d_][^\W\d_]+){{1,2}}))")
#: Every number among the patterns below holds such a stretch.
_LONG_NUMBER = re.compile(r"\d[\d ./()-]{5,}\d", re.A)
#: A digit of a phone number; one that starts a group has another after it.
_DIGIT = r"(?:(?:\x20?[/-]\x20?|[\x20.])(?=\d\d))?\d"
#: Dates, spans of years and decimal numbers, which look like phone numbers in groups.
_NO_PHONE = r"""
    (?:19|20)\d\d[./-][01]\d[./-][0-3]\d(?!\d) | [0-3]\d[./-][0-3]\d[./-](?:19|20)\d\d(?!\d) | [01]\d/(?:19|20)\d\d(?!\d)
    | (?:1[5-9]|20)\d\d\x20?[./-]\x20?(?:1[5-9]|20)\d\d(?!\d) | \d+\.\d+(?!\.?\d)(?!\x20\d)
"""
#: Numbers in the usual groups of a country come first, so that a number after them isn't taken for a part of them.
_PHONE = rf"""
    (?<![\w.+-])(?:
        (?:\+?1[\x20.-]?)?(?:\([2-9]\d\d\)[\x20.-]?|[2-9]\d\d[\x20.-])\d{{3}}[\x20.-]\d{{4}}
        | (?:(?:\+|00)33[\x20.-]?(?:\(0\)\x20?)?|0)[1-9](?P<gap>[\x20.-]?)\d\d(?:(?P=gap)\d\d){{3}}
        | (?:(?:\+|00)34[\x20.-]?)?[6-9]\d(?:\d[\x20.-]\d{{3}}[\x20.-]\d{{3}}|\d(?:[\x20.-]\d\d){{3}}|[\x20.-]\d{{3}}(?:[\x20.-]\d\d){{2}})
        # With a country code, an area code in brackets, or the zero before an area code.
        | \+[1-9]\d{{0,2}}[\x20./-]?(?:\(\d{{1,5}}\)[\x20./-]?)?\d(?:[\x20./-]?\d){{5,12}}
        | \(\d{{2,5}}\)(?:\x20?[/-]\x20?|[\x20.])?\d(?:{_DIGIT}){{4,9}}(?:-\d{{1,4}})?
        | (?!{_NO_PHONE})0\d(?:{_DIGIT}){{6,10}}(?:-\d{{1,4}})?
        # With none of them, a number that isn't part of a longer row of numbers.
        | (?!{_NO_PHONE})[1-9]\d(?:{_DIGIT}){{7,10}}(?![\x20./-]\d)
        | (?:\+\d{{1,3}}[\x20.-]?)?(?:\(\d{{2,4}}\)[\x20.-]?|\d{{2,4}}[\x20.-])\d{{3,4}}[\x20.-]\d{{3,4}}
    )(?![\w-])
    | (?<![\w+])\+\d{{8,14}}(?!\w)
"""
#: Kinds of entities; where finds overlap, the earlier kind counts.
PATTERNS = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]+@(?:[\w-]+\.)+[^\W\d_]{2,}"),
    "ipv4": re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)", re.A),
    # Eight groups, or fewer around a double colon with a digit somewhere.
    "ipv6": re.compile(
        r"(?<![\w:.])(?:(?:[\da-f]{1,4}:){7}[\da-f]{1,4}|(?=[a-f:]*\d)(?!(?:[\da-f]*:){8})(?:[\da-f]{1,4}(?::[\da-f]{1,4})*)?::(?:[\da-f]{1,4}(?::[\da-f]{1,4})*)?)(?![\w:])",
        re.A | re.I),
    # After a plus sign, up to 15 digits are a phone number.
    "card": re.compile(r"(?<![\w.-])(?:(?<!\+)\d(?:[ -]?\d){12,18}|(?<=\+)\d(?:[ -]?\d){15,18})(?![\w-])", re.A),
    "phone": re.compile(_PHONE, re.A | re.X),
}


def permute(values: Sequence[int], sizes: Sequence[int], key: bytes) -> list[int]:
    """Permute all sequences whose ``k``-th value is below ``sizes[k]``: a Feistel network on its two halves."""
    half = len(values) // 2
    halves, limits = [0, 0], [1, 1]
    for k, (value, size) in enumerate(zip(values, sizes, strict=True)):
        side = k >= half
        halves[side], limits[side] = halves[side] * size + value, limits[side] * size
    form = repr(tuple(sizes)).encode()
    for step in range(ROUNDS):
        side = step % 2
        mask = hashlib.shake_256(b"%s|%d|%s|%d" % (key, step, form, halves[1 - side])).digest(limits[side].bit_length() // 8 + 9)
        halves[side] = (halves[side] + int.from_bytes(mask)) % limits[side]
    result = []
    for k in range(len(values) - 1, -1, -1):
        side = k >= half
        halves[side], value = divmod(halves[side], sizes[k])
        result.append(value)
    return result[::-1]


def permute_text(text: str, key: bytes, allowed: Callable[[str], bool] = lambda _: True) -> str:
    """A surrogate of the same form: each letter or digit stays in its alphabet and keeps its case."""
    places = [(k, *_PLACE[char.lower()]) for k, char in enumerate(text) if char.lower() in _PLACE]
    if not places:
        return text
    chars, values = list(text), [place for _, _, place in places]
    while True:
        values = permute(values, [len(alphabet) for _, alphabet, _ in places], key)
        for (k, alphabet, _), value in zip(places, values, strict=True):
            chars[k] = alphabet[value].upper() if text[k].isupper() else alphabet[value]
        if allowed("".join(chars)):
            return "".join(chars)


def _luhn(digits: Sequence[int]) -> int:
    """What the check digit after ``digits`` must be."""
    return -sum(d if k % 2 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))) % 10


def _card(text: str, key: bytes) -> str:
    """Keeps the first digit, which names the network, and whether the check digit is right."""
    digits = [int(char) for char in text if char.isdigit()]
    inner = permute(digits[1:-1], [10] * (len(digits) - 2), key)
    body = [digits[0], *inner]
    new = iter([*body, (digits[-1] - _luhn(digits[:-1]) + _luhn(body)) % 10])
    return "".join(str(next(new)) if char.isdigit() else char for char in text)


def _phone(text: str, key: bytes) -> str:
    """Keeps the country code."""
    code = re.match(r"\+\d{1,3}(?=[ ./(-])|\+\d", text)
    at = code.end() if code else 0
    return text[:at] + permute_text(text[at:], key)


def _email(text: str, key: bytes) -> str:
    """Keeps the top-level domain, and example domains, which belong to nobody."""
    local, _, domain = text.partition("@")
    if not re.search(r"(?:^|\.)example\.(?:com|net|org)$", domain, re.I):
        labels, _, top = domain.rpartition(".")
        domain = f"{permute_text(labels, key + b'domain')}.{top}"
    return f"{permute_text(local, key)}@{domain}"


def _ipv4(text: str, key: bytes) -> str:
    return ".".join(map(str, permute([int(part) for part in text.split(".")], [256] * 4, key)))


def _ipv6(text: str, key: bytes) -> str:
    """Groups keep their lengths."""
    new = iter(permute([int(char, 16) for char in text if char != ":"], [16] * (len(text) - text.count(":")), key))
    return "".join(char if char == ":" else f"{next(new):{'X' if char.isupper() else 'x'}}" for char in text)


@lru_cache(maxsize=16)
def _name_order(names: tuple[str, ...], key: bytes) -> dict[str, str]:
    shuffled = sorted(names, key=lambda name: hashlib.sha256(key + name.encode()).digest())
    return dict(zip(shuffled, [*shuffled[1:], shuffled[0]], strict=True))


def _name(word: str, key: bytes) -> str:
    """One part of a name. A listed given name becomes another one of its gender and script."""
    listed = _LISTED.get(word.lower())
    if listed is None:
        return permute_text(word, key, lambda new: new.lower() not in _LISTED)
    new = _name_order(tuple(listed), key)[word.lower()]
    return new.upper() if word.isupper() else new.capitalize() if word[0].isupper() else new


_SURROGATES = {"email": _email, "ipv4": _ipv4, "ipv6": _ipv6, "card": _card, "phone": _phone, "name": _name}


def _name_parts(text: str) -> set[str]:
    """The capitalised words that follow a title, and listed given names with those that follow them; also in capitals throughout."""
    parts: set[str] = set()
    for match in chain(_TITLE.finditer(text), _GIVEN.finditer(text)):
        if match.start() and text[match.start() - 1].isalnum():
            continue
        words = re.split(r"[ -]", match["name"].lstrip(" -"))
        # Without capitals, nothing tells where a name of several words ends.
        caseless = match.re is _TITLE and words[0].upper() == words[0].lower()
        words = words[:1] if caseless else list(takewhile(lambda word: word[0].isupper(), words))
        if words and match.re is _GIVEN:
            words.append(match["given"])
        parts.update(words, map(str.upper, words))
    return parts


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of each entity in order of place, none overlapping.

    Parts of a name found after a title or with a listed given name count wherever the text repeats them.
    """
    patterns = {"email": PATTERNS["email"]} if "@" in text else {}
    if ":" in text:
        patterns["ipv6"] = PATTERNS["ipv6"]
    if _LONG_NUMBER.search(text):
        patterns |= {kind: PATTERNS[kind] for kind in ("ipv4", "card", "phone")}
    if names := _name_parts(text):
        patterns["name"] = re.compile(rf"(?<!\w)(?:{'|'.join(sorted(map(re.escape, names), key=len, reverse=True))})(?!\w)")
    found: list[tuple[int, int, str]] = []
    for kind, pattern in patterns.items():
        new = [(*match.span(), kind) for match in pattern.finditer(text)]
        if new and found:
            starts = [start for start, _, _ in found]
            # Finds are sorted and apart, so only the last one that starts before the end can overlap.
            new = [x for x in new if not (at := bisect_left(starts, x[1])) or found[at - 1][1] <= x[0]]
        found = sorted([*found, *new])
    return found


def replace_entities(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with surrogates, and the kinds of the entities that were replaced."""
    entities = find_entities(text)
    pieces, at = [], 0
    for start, end, kind in entities:
        pieces += [text[at:start], _SURROGATES[kind](text[start:end], key + kind.encode())]
        at = end
    return "".join([*pieces, text[at:]]), [kind for _, _, kind in entities]


def replace_personal_data(documents: DataFrame, key: bytes, keep: Sequence[str] | None = None) -> DataFrame:
    """Put surrogates into ``text`` and add ``n_entities`` and ``entity_kinds``.

    The same ``key`` gives the same surrogates in every run; without it they can't be traced back.
    Null texts stay null, with no entities; texts without any stay as they are.
    """

    def compute(texts):
        new, counts, kinds = [], [], []
        for text in texts:
            replaced, found = (None, []) if text is None else replace_entities(text.decode("utf-8", "replace"), key)
            new.append(replaced)
            counts.append(len(found))
            kinds.append(",".join(sorted(set(found))))
        return new, counts, kinds

    return map_texts(documents, "text string, n_entities long, entity_kinds string", compute, keep)
