"""Replacing personal data by surrogates of the same kind.

Whatever has a format (mail and network addresses, telephone, card and account
numbers, secrets) is changed by a keyed permutation of all strings of that
format.  So one entity gets one surrogate everywhere, two entities never share
one, and none keeps its own.  Names are open-ended: given names and surnames
each get a surrogate of the same script, made of syllables, and a pass over all
distinct ones makes sure that no two share it.  A name is known by a title before
it; from there, every mention of it in the same document is replaced.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from riskweave.llm.storage import checkpointed
from riskweave.llm.words import send, shards

#: Titles that come before a name, and the gender they tell.
TITLES = {
    "Mr": "m", "Herr": "m", "Monsieur": "m", "Señor": "m", "Sr": "m", "Г-н": "m", "Господин": "m",
    "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f", "Madame": "f", "Mme": "f", "Señora": "f", "Sra": "f", "Г-жа": "f", "Госпожа": "f",
}
GIVEN = {
    ("latin", "m"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leon Marco Noah Oscar Paul".split(),
    ("latin", "f"): "Anna Berta Clara Diana Emma Flora Greta Helen Irene Julia Karla Laura Maria Nora Olga Paula".split(),
    ("cyrillic", "m"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл".split(),
    ("cyrillic", "f"): "Анна Вера Галина Дарья Елена Жанна Ирина Ксения".split(),
}
SYLLABLES = {"latin": ("bdfgklmnprstvz", "aeiou"), "cyrillic": ("бвгдзклмнпрст", "аеиоу")}

_NAME = r"[^\W\d_a-zß-öø-ÿа-яё][^\W\d_]+(?:-[^\W\d_]+)?"
_PATTERNS = {
    "email": r"[^\W_][\w.%+-]*@[^\W_][\w-]*(?:\.[\w-]*[^\W_])+",
    "secret": r"(?:(?<=\bAKIA)[A-Z0-9]{16}\b|(?<=\bghp_)\w{36}\b|(?i:(?:token|secret|passw(?:or)?d|api[_-]?key)\b)[\"']?[ \t]*[:=][ \t]*[\"'][^\"'\s]{6,}[\"'])",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?![\w]|\.\d)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]?\d{4}(?!\d)|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w.])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w]|\.\d)",
    "name": r"\b(?:" + "|".join(TITLES) + rf")\b\.? {_NAME}(?: {_NAME})?",
}
ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _PATTERNS.items()))
#: No entity but a name does without one of these, and none goes over a line's end.
_SIGN = re.compile("[@0-9\"']")
_VALUE = re.compile(r"[\"']([^\"'\s]+)[\"']$")

#: Characters that stand for one another, so that a surrogate keeps the format.
_CLASSES = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"] + [
    "".join(map(chr, (c for c in range(a, b + 1) if chr(c).isalpha()))) for a, b in ((0xDF, 0xF6), (0xF8, 0xFF), (0xC0, 0xD6), (0xD8, 0xDE), (0x3B1, 0x3C9), (0x391, 0x3A9), (0x430, 0x44F), (0x410, 0x42F))
]
_CLASS = {c: (k, i) for k, chars in enumerate(_CLASSES) for i, c in enumerate(chars)}
_HEX = re.compile(r"[0-9a-f]+|[0-9A-F]+")


class Cipher:
    """Keyed permutations of the numbers below any size."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key).digest()

    def draw(self, *parts: object) -> int:
        return int.from_bytes(hashlib.blake2b(repr(parts).encode(), key=self.key, digest_size=64).digest())

    def _permute(self, x: int, size: int, about: str, back: bool) -> int:
        """Four Feistel rounds over the bits of ``size``, repeated until the result is below it."""
        half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        while True:
            left, right = x >> half, x & mask
            for turn in reversed(range(4)) if back else range(4):
                if back:
                    left, right = right ^ (self._stream(turn, left, about, half) & mask), left
                else:
                    left, right = right, left ^ (self._stream(turn, right, about, half) & mask)
            x = left << half | right
            if x < size:
                return x

    def _stream(self, turn: int, value: int, about: str, bits: int) -> int:
        out = 0
        for block in range(-(-bits // 512)):
            out = out << 512 | self.draw(turn, value, about, block)
        return out

    def move(self, x: int, size: int, about: str) -> int:
        """A permutation that leaves no number in its place (for a ``size`` over 1)."""
        if size < 2:
            return x
        step = 1 + self.draw("step", about) % (size - 1)
        return self._permute((self._permute(x, size, about, False) + step) % size, size, about, True)

    def same_format(self, text: str, about: str) -> str:
        """Another string with letters, digits and signs in the same places."""
        if _HEX.fullmatch(text) and len(text) > 16 and not text.isdigit():
            digits = "0123456789abcdef" if text.islower() else "0123456789ABCDEF"
            places = [(i, digits, digits.index(c)) for i, c in enumerate(text)]
            about += "hex"
        else:
            places = [(i, _CLASSES[k], n) for i, c in enumerate(text) if c in _CLASS for k, n in [_CLASS[c]]]
        return self._rewrite(text, places, about)

    def _rewrite(self, text: str, places: list[tuple[int, str, int]], about: str) -> str:
        value, size = 0, 1
        for _, chars, n in places:
            value, size = value * len(chars) + n, size * len(chars)
        form = "".join(str(_CLASS[c][0]) if c in _CLASS else c for c in text) if "hex" not in about else str(len(text))
        value, out = self.move(value, size, f"{about} {form}"), list(text)
        for i, chars, _ in reversed(places):
            value, n = divmod(value, len(chars))
            out[i] = chars[n]
        return "".join(out)


def luhn(digits: str) -> bool:
    """Does a card number's check digit fit?"""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def surrogate(kind: str, text: str, cipher: Cipher) -> str:
    """The surrogate of an entity that has a format."""
    if kind == "email":
        name, _, host = text.lower().rpartition("@")
        host, _, top = host.rpartition(".")
        new = f"{cipher.same_format(name, 'mail')}@{cipher.same_format(host, 'host')}.{top}"
        return "".join(n.upper() if o.isupper() and len(n.upper()) == 1 else n for o, n in zip(text, new))
    if kind == "secret" and (value := _VALUE.search(text)):
        return text[: value.start(1)] + cipher.same_format(value[1], kind) + text[value.end(1) :]
    if kind == "ip":
        parts = [int(p) for p in text.split(".")]
        low = [(0, 10) if p < 10 else (10, 90) if p < 100 else (100, 156) for p in parts]
        value, size = 0, 1
        for p, (least, count) in zip(parts, low):
            value, size = value * count + p - least, size * count
        value, out = cipher.move(value, size, f"ip {low}"), []
        for least, count in reversed(low):
            value, n = divmod(value, count)
            out.append(str(least + n))
        return ".".join(reversed(out))
    if kind == "card":
        digits = re.sub(r"\D", "", text)
        valid, new = luhn(digits), digits
        while new == digits or luhn(new) != valid:
            new = cipher.same_format(new, kind)
            if new == digits:
                break
        rest = iter(new)
        return re.sub(r"\d", lambda _: next(rest), text)
    if kind == "phone" and text[0] == "+":
        country = re.match(r"\+\d{1,3}(?=\D)|\+\d", text)[0]
        return country + cipher.same_format(text[len(country) :], "phone" + country)
    return cipher.same_format(text, kind)


def name_parts(text: str) -> tuple[str, list[tuple[str, str]]]:
    """Title with its blank, and each part of the name with its script and kind: a gender's given name, or a surname."""
    title, name = re.match(r"(\S+ )(.*)", text, re.S).groups()
    *given, surname = name.split(" ")
    kinds = [*((part, TITLES[title.strip(" .")]) for part in given), (surname, "surname")]
    return title, [(part, f"{'cyrillic' if re.search('[а-яё]', part.lower()) else 'latin'} {kind}") for part, kind in kinds]


def new_name(name: str, group: str, attempt: int, cipher: Cipher) -> str:
    """A surname of four syllables, or a given name of the same gender joined to one of three."""
    script, kind = group.split()
    value = cipher.draw("name", name, group, attempt)
    consonants, vowels = SYLLABLES[script]
    syllables = ""
    for _ in range(4 if kind == "surname" else 3):
        value, c = divmod(value, len(consonants))
        value, v = divmod(value, len(vowels))
        syllables += consonants[c] + vowels[v]
    if kind == "surname":
        return syllables.title()
    return f"{GIVEN[script, kind][value % len(GIVEN[script, kind])]}-{syllables.title()}"


def names_in(text: str | None) -> list[list[tuple[str, str]]]:
    """The parts of each name that follows a title."""
    found = []

    def note(match: re.Match) -> str:
        if match.lastgroup == "name":
            found.append(name_parts(match[0])[1])
        return ""

    if text and any(title in text for title in TITLES):
        rewrite(text, note)
    return found


def one_kind_each(names: list[list[tuple[str, str]]]) -> dict[str, str]:
    """What a part is where it stands alone: full names tell it better than a title with one word."""
    alone = dict(parts[0] for parts in names if len(parts) == 1)
    full = [parts for parts in names if len(parts) > 1]
    return alone | dict(parts[0] for parts in full) | dict(parts[-1] for parts in full)


def rewrite(text: str, new: Callable[[re.Match], str], mention: re.Pattern | None = None) -> tuple[str, int]:
    """Put ``new`` in place of each entity, and of each ``mention`` between them; only lines that can hold one are searched."""
    titles, total = [title for title in TITLES if title in text], 0
    if not titles and not _SIGN.search(text):
        return text, 0
    lines = text.split("\n")
    for i, line in enumerate(lines):
        entities = list(ENTITY.finditer(line)) if _SIGN.search(line) or any(title in line for title in titles) else []
        out, done = [], 0
        for start, end, match in [*((m.start(), m.end(), m) for m in entities), (len(line), len(line), None)]:
            between, count = mention.subn(new, line[done:start]) if mention else (line[done:start], 0)
            out += [between, new(match) if match else ""]
            total, done = total + count + (match is not None), end
        lines[i] = "".join(out)
    return "\n".join(lines), total


def find_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in shards(batches):
        found = set()
        for text in table["text"].to_pylist():
            names = names_in(text)
            found.update(part for parts in names for part in parts)
        yield pa.RecordBatch.from_pydict({"name": pa.array([n for n, _ in found], pa.string()), "grp": pa.array([g for _, g in found], pa.string())})


def second_names(docs: DataFrame, cipher: Cipher, most: int) -> dict[tuple[str, str], int]:
    """Names whose first surrogate belongs to another name too, with the attempt that gives them one of their own."""
    names = checkpointed(docs.select("text").mapInArrow(find_names, "name string, grp string").distinct())
    attempts: dict[tuple[str, str], int] = {}

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = list(zip(batch["name"].to_pylist(), batch["grp"].to_pylist()))
            new = [new_name(n, g, attempts.get((n, g), 0), cipher) for n, g in pairs]
            yield pa.RecordBatch.from_pydict({"name": batch["name"], "grp": batch["grp"], "new": pa.array(new, pa.string())})

    while True:
        proposed = names.mapInArrow(propose, "name string, grp string, new string")
        first = proposed.groupBy("new").agg(F.min(F.struct("name", "grp")).alias("first"), F.count("*").alias("n")).where("n > 1")
        clashes = proposed.join(first, "new").where(F.struct("name", "grp") != F.col("first")).select("name", "grp").limit(most + 1).collect()
        if not clashes:
            return attempts
        if len(attempts) + len(clashes) > most:
            raise ValueError(f"more than {most} names share a surrogate: give surnames more syllables")
        for row in clashes:
            attempts[row.name, row.grp] = attempts.get((row.name, row.grp), 0) + 1


def replace(batches: Iterator[pa.RecordBatch], cipher: Cipher, attempts: dict, count: str) -> Iterator[pa.RecordBatch]:
    def renamed(parts: list[tuple[str, str]]) -> str:
        return " ".join(new_name(*part, attempts.get(part, 0), cipher) for part in parts)

    def replaced(text: str | None) -> tuple[str | None, int]:
        if text is None:
            return None, 0
        kinds = one_kind_each(names_in(text))

        def new(match: re.Match) -> str:
            kind, found = match.lastgroup, match[0]
            if kind == "mention":
                return renamed([(part, kinds[part]) for part in found.split(" ")])
            if kind != "name":
                return surrogate(kind, found, cipher)
            title, parts = name_parts(found)
            return title + renamed(parts if len(parts) > 1 else [(parts[0][0], kinds[parts[0][0]])])

        any_part = "|".join(map(re.escape, sorted(kinds, key=len, reverse=True)))
        return rewrite(text, new, re.compile(rf"\b(?P<mention>(?:{any_part})(?: (?:{any_part}))*)\b") if kinds else None)

    for table in shards(batches):
        done = [replaced(text) for text in table["text"].to_pylist()]
        table = table.set_column(table.schema.get_field_index("text"), "text", pa.array([t for t, _ in done], pa.string()))
        yield from send(table.append_column(count, pa.array([n for _, n in done], pa.int64())))


def replace_personal_data(docs: DataFrame, key: bytes, count: str = "n_replaced", most_clashes: int = 100_000) -> DataFrame:
    """``docs`` with surrogates in ``text`` and the number of entities replaced.

    The same ``key`` gives the same surrogates in every run; keep it secret, as
    it leads back to the originals.  A word that is a name in one place of a document
    is taken for that name wherever the document has it.  All columns stay; one named ``count`` is
    replaced.  Null texts stay null with a count of 0.
    """
    docs, cipher = docs.drop(count), Cipher(key)
    attempts = second_names(docs, cipher, most_clashes)
    schema = StructType([*docs.schema.fields, StructField(count, LongType())])
    return docs.mapInArrow(partial(replace, cipher=cipher, attempts=attempts, count=count), schema)
