"""Task-side parts of surrogate generation: detection, and keyed replacement without collisions."""

from __future__ import annotations

import hashlib
import hmac
import math
import re
import unicodedata

import pyarrow as pa

from factorkit.llm.names_kernel import GIVEN, GIVEN_NAMES, LETTERS, PARTICLES, names

_GAP = r"[ \u00a0\u202f./-]"
#: Ways of writing phone numbers: with a country code, then national forms.
PHONE = "|".join(
    (
        rf"(?<![\w+])(?:\+|00(?=[1-9])){_GAP}?(?=(?:[^\w\n]{{0,3}}\d){{8,15}}(?!\d))\d{{1,3}}(?:{_GAP}{{0,3}}(?:\(\d{{1,5}}\)|\d{{1,12}})){{1,7}}(?!\w)",
        # North America, also with a leading 1
        rf"(?<![\w-])(?:1{_GAP})?\(\d{{3}}\){_GAP}?\d{{3}}{_GAP}\d{{4}}(?![\w-])",
        r"(?<![\w-])(?:1[ .-])?\d{3}[.-]\d{3}[.-]\d{4}(?![\w-])",
        r"(?<![\w-])(?:1[ .-])?[2-9]\d\d[ \u00a0]\d{3}[ \u00a0-]\d{4}(?![\w-])",
        # France: five pairs
        rf"(?<![\w-])0[1-9](?:{_GAP}?\d\d){{4}}(?![\w-])",
        # Germany and Britain: an area code with 0, then one to four groups
        rf"(?<![\w-])(?:\(0[1-9]\d{{1,4}}\){_GAP}?|0[1-9]\d{{1,4}}(?:{_GAP}| [/-] ))(?=(?:{_GAP}?\d){{5,9}}(?![\w-]))\d{{2,9}}(?:[ \u00a0-]\d{{1,5}}){{0,3}}(?![\w-])",
        r"(?<![\w-])0[1-9]\d{8,10}(?![\w-])",
        # Spain: nine digits in groups
        r"(?<![\w-])[6-9]\d\d(?:[ \u00a0.-]\d{3}){2}(?![\w-])|(?<![\w-])[6-9]\d\d(?:[ \u00a0.-]\d\d){3}(?![\w-])|(?<![\w-])[89]\d[ \u00a0.-]\d{3}(?:[ \u00a0.-]\d\d){2}(?![\w-])",
        # Any other form after a word that announces it
        r"(?:(?<=[Tt]el: )|(?<=[Tt]el\. )|(?<=[Tt]el\.: )|(?<=[Pp]hone: )|(?<=[Tt]elefon: )|(?<=[Tt]éléphone : )|(?<=[Tt]eléfono: )|(?<=[Mm]obile: )|(?<=[Ff]ax: ))\(?\d(?:[ \u00a0()./-]{0,3}\d){5,14}(?![\w-])",
    )
)
#: Country codes; none begins another one, so numbers that keep theirs stay distinct.
COUNTRY = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")

#: Kinds of entities in the order in which they are looked for at a place.
DETECT = re.compile(
    "|".join(
        (
            r"(?P<email>(?<![\w.+%-])[\w.+%-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})",
            r"(?P<secret>(?<![A-Za-z0-9_-])(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?:AKIA|ghp_|sk-)[A-Za-z0-9]{16,})(?![A-Za-z0-9_-]))",
            r"(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d))",
            r"(?P<card>(?<![\w-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-]))",
            rf"(?P<phone>{PHONE})",
            r"(?P<social>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))",
        )
    )
)
#: Every entity but a name holds one of these signs.
SIGNS = re.compile(r"[@\d]|AKIA|ghp_|sk-")


#: Letters that replace each other: vowels stay vowels, and case and script are kept.
_CLASSES = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ"]
_CLASSES += ["аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ"]
_CLASSES += ["àáâãäåæèéêëìíîïòóôõöøœùúûüýÿ", "çðñþßćčďđğłńňřśšşťźżž", "ÀÁÂÃÄÅÆÈÉÊËÌÍÎÏÒÓÔÕÖØŒÙÚÛÜÝŸ", "ÇÐÑÞẞĆČĎĐĞŁŃŇŘŚŠŞŤŹŻŽ"]
_CLASSES += ["αεηιουω", "άέήίόύώ", "βγδζθκλμνξπρσςτφχψ", "ΑΕΗΙΟΥΩ", "ΆΈΉΊΌΎΏ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ"]
_CLASSES += ["ابتثجحخدذرزسشصضطظعغفقكلمنهوي", "אבגדהוזחטיכלמנסעפצקרשת", "µʔ"]


class Letters(dict):
    """The class of each character.  Letters and digits without one listed share it with their neighbours in Unicode."""

    def __missing__(self, c: str) -> str | None:
        same = ""
        if c.isalnum():
            size = 10 if c.isdecimal() else 256
            start = ord(c) - unicodedata.decimal(c) if c.isdecimal() else ord(c) // size * size
            near = map(chr, range(start, start + size))
            same = "".join(x for x in near if x.isalnum() and x not in LISTED and unicodedata.category(x) == unicodedata.category(c))
        self[c] = same if len(same) > 1 else None
        return self[c]


LISTED = frozenset("".join(_CLASSES))
_CLASS = Letters({c: letters for letters in _CLASSES for c in letters})


class Keyed:
    """Replacements under one secret key; each kind of value is permuted without fixed points.

    A value is read as a number.  A Feistel network over its two halves
    permutes those numbers, and the surrogate is the value's successor in the
    permuted order.  Distinct values so keep distinct surrogates, and no value
    stands for itself.
    """

    def __init__(self, key: bytes):
        self.key = key
        self.orders: dict[tuple[int, str], list[int]] = {}

    def draw(self, *parts) -> int:
        digest = hmac.new(self.key, "\x1f".join(map(str, parts)).encode("utf-8", "replace"), hashlib.sha256).digest()
        return int.from_bytes(digest, "big") << 256 | int.from_bytes(hashlib.sha256(digest).digest(), "big")

    def permuted(self, value: int, sizes: list[int], use: str) -> int:
        """``value`` is a number of as many digits as there are ``sizes``, each below its size."""
        if len(sizes) < 2:
            return self.shuffled(value, sizes[0], use) if sizes else value
        left, right = math.prod(sizes[: len(sizes) // 2]), math.prod(sizes[len(sizes) // 2 :])
        rounds = range(8)
        a, b = divmod(value, right)
        for i in rounds:
            a, b = ((a + self.draw(use, i, b)) % left, b) if i % 2 else (a, (b + self.draw(use, i, a)) % right)
        a, b = divmod((a * right + b + 1) % (left * right), right)
        for i in reversed(rounds):
            a, b = ((a - self.draw(use, i, b)) % left, b) if i % 2 else (a, (b - self.draw(use, i, a)) % right)
        return a * right + b

    def shuffled(self, value: int, size: int, use: str) -> int:
        """The value after this one in a keyed order of a few values."""
        order = self.orders.get((size, use))
        if order is None:
            order = self.orders[size, use] = sorted(range(size), key=lambda i: self.draw(use, i))
        return order[(order.index(value) + 1) % size]

    def characters(self, text: str, use: str, classes: dict[str, str] = _CLASS) -> str:
        """Replace letters and digits by others of their class; all other characters stay."""
        kinds = [classes[c] for c in text]
        # Long values are permuted in stretches, which keeps the numbers small.
        out = []
        for start in range(0, len(text), 24):
            value, sizes = 0, []
            stretch = list(zip(text[start : start + 24], kinds[start : start + 24], strict=True))
            for c, letters in stretch:
                if letters:
                    value = value * len(letters) + letters.index(c)
                    sizes.append(len(letters))
            value = self.permuted(value, sizes, f"{use}{start}{[k and k[0] for _, k in stretch]}")
            made = []
            for c, letters in reversed(stretch):
                if letters:
                    value, at = divmod(value, len(letters))
                    c = letters[at]
                made.append(c)
            out += reversed(made)
        return "".join(out)

    def digits(self, text: str, use: str, keep: int = 0) -> str:
        """Replace the digits after the first ``keep``, whatever stands between them."""
        own = [c for c in text if c.isdigit()]
        new = iter(own[:keep] + list(self.characters("".join(own[keep:]), use)))
        return "".join(next(new) if c.isdigit() else c for c in text)

    def name(self, word: str) -> str:
        """A listed given name becomes another one of its gender and script; other words get new letters."""
        group = GIVEN.get(word)
        if group:
            listed = GIVEN_NAMES[group]
            return listed[self.shuffled(listed.index(word), len(listed), f"given{group}")]
        made = self.characters(word, "name")
        while made in GIVEN:  # a listed name already stands for another one
            made = self.characters(made, "name")
        return made

    def replace(self, kind: str, value: str) -> str:
        if kind == "email":
            local, _, domain = value.rpartition("@")
            host, _, top = domain.rpartition(".")
            return f"{self.characters(local, 'local')}@{self.characters(host, 'host')}.{top}"
        if kind == "secret":
            hexadecimal = next((h for h in ("0123456789abcdef", "0123456789ABCDEF") if set(value) <= set(h)), None)
            if hexadecimal:
                return self.characters(value, kind, dict.fromkeys(hexadecimal, hexadecimal))
            mark = re.match("AKIA|ghp_|sk-", value)[0]
            return mark + self.characters(value[len(mark) :], kind)
        if kind == "ip":
            number = int.from_bytes(bytes(map(int, value.split("."))), "big")
            return ".".join(map(str, self.permuted(number, [256] * 4, kind).to_bytes(4, "big")))
        if kind == "card":
            own = [int(c) for c in value if c.isdigit()]
            new = [int(c) for c in self.characters("".join(map(str, own[:-1])), kind)]
            # The last digit keeps its distance from a valid check digit.
            check = (_check_digit(new) + own[-1] - _check_digit(own[:-1])) % 10
            made = iter([*new, check])
            return "".join(str(next(made)) if c.isdigit() else c for c in value)
        if kind in ("phone", "social"):
            return self.digits(value, kind, keep=COUNTRY.match(re.sub(r"\D", "", value)).end() if value[0] == "+" else 0)
        return LETTERS.sub(lambda m: m[0] if m[0] in PARTICLES else self.name(m[0]), value)


def _check_digit(digits: list[int]) -> int:
    doubled = (d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
    return -sum(doubled) % 10


def is_card(value: str) -> bool:
    """Whether a number begins like a payment card's and ends with the right check digit; order numbers and ISBNs don't."""
    digits = [int(c) for c in value if c.isdecimal()]
    return digits[0] in range(2, 7) and digits[-1] == _check_digit(digits[:-1])


def rewrite_batches(key: bytes):
    """Arrow function: replaces entities in ``text`` and lists them, their own values only as keyed digests."""
    keyed = Keyed(key)
    entity = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("digest", pa.string()), ("surrogate", pa.string())])

    def entities(text: str):
        """Kind, start and end of all entities in order; where two overlap, the first and longest counts."""
        found = [("name", *place) for place in names(text)]
        if SIGNS.search(text):
            at = 0
            for line in text.split("\n"):
                if SIGNS.search(line):
                    found += ((m.lastgroup, at + m.start(), at + m.end()) for m in DETECT.finditer(line) if m.lastgroup != "card" or is_card(m[0]))
                at += len(line) + 1
        last = 0
        for kind, start, end in sorted(found, key=lambda e: (e[1], -e[2])):
            if start >= last:
                yield kind, start, end
                last = end

    def rewrite(text: str | None):
        out, found, at, length = [], [], 0, 0
        for kind, start, end in entities(text or ""):
            value = text[start:end]
            new = keyed.replace(kind, value)
            if new == value and kind == "email":  # signs alone, as in _@-.com, name nobody
                continue
            if new == value:
                raise ValueError(f"no surrogate for a value of kind {kind}")
            out += [text[at:start], new]
            length += start - at
            plain = value
            if kind in ("phone", "card", "social", "ip"):  # however the number is written
                plain = ".".join(str(int(n)) for n in value.split(".")) if kind == "ip" else "".join(str(int(c)) for c in value if c.isdecimal())
            found.append({"kind": kind, "start": length, "digest": f"{keyed.draw('digest', plain) % (1 << 64):016x}", "surrogate": new})
            length += len(new)
            at = end
        return "".join([*out, text[at:]]) if found else text, found

    def run(batches):
        for batch in batches:
            done = [rewrite(t.as_py()) for t in batch["text"]]
            columns = [pa.array([t for t, _ in done], pa.string()) if c == "text" else batch[c] for c in batch.schema.names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([e for _, e in done], pa.list_(entity))], [*batch.schema.names, "entities"])
            del done, columns
            pa.default_memory_pool().release_unused()  # else an idle worker would keep it

    return run
