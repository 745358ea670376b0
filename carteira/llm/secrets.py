"""Secrets in texts: known shapes, and strings that a primed compressor can't predict.

A password or key is random, and random characters don't compress. Beside the
known shapes, strings that follow a sensitive word are judged by novelty: how
many bytes they add to the compressed text around them, when the compressor
also knows common identifiers. Other copies of the string are left out of the
text around it, or a repeated secret would seem to be known. Identifiers cost
little, since they resemble what is around them; a secret costs nearly a byte
per character. Long words can cost much too, so a string must also be hard to
write with the letter sequences of common words.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.llm.common_words import WORDS

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "novel")

SENSITIVE = re.compile(
    r"password|passwd|passphrase|pwd|secret|token|api.?key|private.?key|access.?key|credential|bearer|auth", re.I | re.A)
#: Strings that begin up to so many characters after a sensitive word, on the same line, may be secrets.
REACH = 48
SHORTEST = 12
STRING = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{%d,}={0,2}" % SHORTEST)
#: Common identifiers, one dictionary for all texts.
IDENTIFIERS = """
import export return function class const static public private string number boolean object array null true false
username password secret token api_key access_key secret_key private_key client_id client_secret authorization bearer
credential session cookie header request response config settings environment database connection host port user admin
localhost example test default value name path file directory version README LICENSE https http www com org index main
get_value set_value from_string to_string created_at updated_at content_type max_length timeout encoding utf-8 sha256
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 xxxxxxxxxxxxxxxx ****************
""".encode()
AROUND = 500
#: Compressed bytes a character must add.
NOVELTY = 0.5
#: Bits a character must take when common words are known.
WORDLESS = 6.0

_dictionary = zstandard.ZstdCompressionDict(IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def novelty(before: str, string: str, after: str) -> float:
    """Compressed bytes per character that ``string`` adds to the text around it."""
    compress = zstandard.ZstdCompressor(level=9, dict_data=_dictionary, write_checksum=False,
                                        write_content_size=False, write_dict_id=False).compress
    around = (before + after).encode()
    return (len(compress(around + string.encode())) - len(compress(around))) / len(string)


def surroundings(text: str, start: int, end: int) -> tuple[str, str]:
    """Up to ``AROUND`` characters before and after a string, with its other copies blanked.

    Copies are looked for a string's length further, so none is cut by the edge.
    """
    string, reach = text[start:end], AROUND + end - start
    before, after = text[max(0, start - reach):start], text[end:end + reach]
    blank = " " * len(string)
    return before.replace(string, blank)[-AROUND:], after.replace(string, blank)[:AROUND]


def spelled(string: str) -> str:
    """Lower case, with a space before the string and for all that separates words."""
    return " " + re.sub(r"[^a-z0-9]+", " ", string.lower())


_spelled = "".join(map(spelled, [*WORDS, *IDENTIFIERS.decode().split("abcdef")[0].split()]))
_grams = [Counter(_spelled[i:i + n] for i in range(len(_spelled) - n + 1)) for n in (1, 2, 3, 4)]


@functools.lru_cache(1 << 18)
def last_bits(letters: str) -> float:
    """Bits to write the last of up to four letters after the others."""
    chance = (_grams[0][letters[-1]] + 1) / (len(_spelled) + 37)
    for n in range(1, len(letters)):
        chance = (_grams[n][letters[-n - 1:]] + 4 * chance) / (_grams[n - 1][letters[-n - 1:-1]] + 4)
    return -math.log2(chance)


def word_bits(string: str) -> float:
    """Bits per character to write ``string`` when the letter sequences of common words are known."""
    text = spelled(string)
    return sum(last_bits(text[max(0, at - 3):at + 1]) for at in range(1, len(text))) / max(1, len(text) - 1)


def candidates(text: str):
    """(start, end) of every string that follows a sensitive word closely, in order and once each."""
    done = 0
    for word in SENSITIVE.finditer(text):
        line_end = text.find("\n", word.end(), word.end() + REACH)
        last = word.end() + REACH if line_end < 0 else line_end
        done = max(done, word.end())
        while done <= last and (near := STRING.search(text, done, last + SHORTEST)):
            start, done = STRING.match(text, near.start()).span()
            yield start, done


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind as its place in ``KINDS``, end) of all secrets, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found.sort()
    known, covered, novel = iter([*found, (len(text), 0, 0)]), 0, []
    start_known, _, end_known = next(known)
    for start, end in candidates(text):
        while start_known < end:  # known spans up to here reach as far as ``covered``
            covered = max(covered, end_known)
            start_known, _, end_known = next(known)
        if covered <= start and word_bits(text[start:end]) >= WORDLESS:
            before, after = surroundings(text, start, end)
            if novelty(before, text[start:end], after) >= NOVELTY:
                novel.append((start, 3, end))
    return sorted(found + novel)


def secret_spans(text: str | Column) -> Column:
    """Array of (``start``, ``kind``, ``end``) of the secrets in a text column, in code points.

    Base kinds are ``assign``, ``access`` and ``hex``; ``novel`` marks strings
    found by their novelty alone. Null and empty texts have none.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<start: long, kind: string, end: long>>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([[{"start": a, "kind": KINDS[k], "end": b} for a, k, b in find_spans(t.as_py() or "")]
                         for t in texts], kind)

    return of(text)


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; overlapping ones are masked as one.

    ``n_chars``, where there is one, follows the new length; rows without secrets stay as they are.
    """
    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            pieces, at = [], 0
            for start, _, end in find_spans(text or ""):
                if start >= at:
                    pieces += [text[at:start], mask]
                at = max(at, end)
            out.append("".join(pieces) + text[at:] if pieces else text)
        return pa.array(out, pa.string())

    changed = docs.withColumn("text", masked("text"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text"))
                                     .cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)
