"""License notices in documents, recognised by how well they compress after a known notice.

A block that may hold a notice is compressed on its own and then once after each template, given to the
compressor as a raw dictionary. The template that saves most is the likeliest license; it is
confirmed by comparing the two wordings word by word.

Blocks are of two kinds: passages of license texts and file headers, which start with known words and may be wrapped
over many lines and comment marks, and single sentences that mention a license.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import islice

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from rxrecon.llm.frames import map_texts
from rxrecon.llm.license_texts import NOTICES, OPENINGS, PASSAGES, TELLING, Template

# A text without any of these has neither kind of block.
HINTS = (b"licen", b"permission", b"redistribut", b"source code form", b"unencumbered")
MENTION = re.compile(r"licen[cs]e", re.IGNORECASE)
OPENING = re.compile("|".join(r"\b" + r"[\W_]+".join(o.split()) + r"\b" for o in OPENINGS), re.IGNORECASE)
WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
LINE = re.compile(r"[^\n]+")
SENTENCE = re.compile(r"\S.*?(?:[.!?](?=\s|$)|$)", re.DOTALL)
# What may stand before the words of a wrapped line: comment marks and white space.
MARGIN = " \t\r#*/;%-"
# A template must save this share of a sentence's compressed size, or of the passage's own.
LEAST_SAVED = 0.2
# A passage may lack this share of its template's words, and add as many.
MOST_CHANGED = 0.2


def words_of(text: str, start: int = 0, most: int | None = None) -> list[tuple[str, int, int]]:
    """(word, start, end) of the words from ``start`` on, at most so many, in lower case; version 3.0 is written as 3."""
    found = islice(WORD.finditer(text, start), most)
    return [(re.sub(r"(\.0)+$", "", m[0].lower()), m.start(), m.end()) for m in found]


@lru_cache(maxsize=None)
def _template_words(text: str) -> list[str]:
    return [w for w, _, _ in words_of(text)]


LONGEST = max(len(_template_words(t.text)) for t in PASSAGES)
# A template cannot save its share of a sentence with more words than this.
LONGEST_SENTENCE = round(max(len(_template_words(t.text)) for t in NOTICES) / LEAST_SAVED)


@lru_cache(maxsize=1)
def _compressors() -> tuple[zstandard.ZstdCompressor, dict[Template, zstandard.ZstdCompressor]]:
    plain = dict(level=3, write_content_size=False, write_checksum=False, write_dict_id=False)
    raw = zstandard.DICT_TYPE_RAWCONTENT
    return zstandard.ZstdCompressor(**plain), {
        t: zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(" ".join(_template_words(t.text)).encode(), dict_type=raw), **plain)
        for t in NOTICES + PASSAGES
    }


def savings(words: list[str], templates: list[Template]) -> list[tuple[int, float, Template]]:
    """(bytes saved, share of the compressed size saved, template), the most first; ties stay in the order of ``templates``."""
    alone, after = _compressors()
    data = " ".join(words).encode("utf-8", "replace")
    size = len(alone.compress(data))
    saved = ((size - len(after[t].compress(data)), t) for t in templates)
    return sorted(((n, n / size, t) for n, t in saved), key=lambda x: -x[0])


def sentence_notice(sentence: str) -> dict | None:
    """The license that a sentence gives notice of: the best saving template that its wording confirms."""
    own = [w for w, _, _ in words_of(sentence, most=LONGEST_SENTENCE + 1)]
    for _, share, template in savings(own, NOTICES) if len(own) <= LONGEST_SENTENCE else ():
        if share < LEAST_SAVED:
            return None
        known = _template_words(template.text)
        added = [w for w in own if w not in known]
        if set(_template_words(template.needs)) <= set(own) and not TELLING.intersection(added):
            return {"license": template.license, "saved": share, "added": added}
    return None


def passage_notice(words: list[tuple[str, int, int]]) -> dict | None:
    """The license whose passage ``words`` begin with, and where it ends; more text may follow."""
    own = [w for w, _, _ in words]
    for saved, share, template in savings(own, PASSAGES):
        known = _template_words(template.text)
        if saved < LEAST_SAVED * len(_compressors()[0].compress(" ".join(known).encode())):
            return None
        near = own[: round((1 + MOST_CHANGED) * len(known)) + 1]
        same = [m for m in SequenceMatcher(None, near, known, autojunk=False).get_matching_blocks() if m.size]
        while same and same[-1].size < 3 and same[-1].b + same[-1].size < len(known):
            same.pop()  # a chance match after the passage's end
        if not same:
            continue
        kept = {i for m in same for i in range(m.a, m.a + m.size)}
        end = max(kept) + 1
        added = [w for i, w in enumerate(near[:end]) if i not in kept]
        shared = {near[i] for i in kept}
        if (
            max(len(known) - len(kept), len(added)) <= MOST_CHANGED * len(known)
            and set(_template_words(template.needs)) <= shared
            and not TELLING.intersection(added)
        ):
            return {"end": words[end - 1][2], "license": template.license, "saved": share, "added": added}
    return None


def _sentences(text: str, line: re.Match) -> list[tuple[int, int]]:
    """Sentences of one line that mention a license; then those that begin on the line before or end on the next."""
    start, end = line.span()
    before = text.rfind("\n", 0, max(start - 1, 0)) + 1
    after = text.find("\n", end + 1)
    spans = [(start, end), (start, len(text) if after < 0 else after), (before, end)]
    found = [(a + m.start(), a + m.end()) for a, b in dict.fromkeys(spans) for m in SENTENCE.finditer(text[a:b]) if MENTION.search(m[0])]
    return [(a, b) for a, b in dict.fromkeys(found) if a < end and b > start]


def notices(text: str) -> list[dict]:
    """All notices of one text in order, none inside another."""
    found: list[dict] = []
    end = 0
    for opening in OPENING.finditer(text):
        if opening.start() < end:
            continue
        if known := passage_notice(words_of(text, opening.start(), round((1 + MOST_CHANGED) * LONGEST) + 1)):
            end = known["end"]
            found.append({"start": opening.start(), **known})
    starts, ends = [n["start"] for n in found], [n["end"] for n in found]
    end = 0
    for line in LINE.finditer(text):
        for a, b in _sentences(text, line) if MENTION.search(line[0]) else ():
            earlier = bisect_left(starts, b)
            if a >= end and not (earlier and ends[earlier - 1] > a) and (known := sentence_notice(text[a:b])):
                end = b
                found.append({"start": b - len(text[a:b].lstrip(MARGIN)), "end": b, **known})
    return sorted(found, key=lambda n: n["start"])


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, notices) for every row of ``docs``: all license notices in its whole text, in order.

    A notice has its ``start`` and ``end`` in characters, the ``license``, the share of its block's compressed size that
    the template ``saved``, and the words it ``added`` to the template. Of a license text, the notice is the passage that grants the
    license, without the disclaimer that follows. Null and empty texts have none.
    """

    def rows(ids, texts):
        found = []
        for text in texts:
            lower = (text or b"").lower()
            found.append(notices(text.decode("utf-8", "replace")) if any(h in lower for h in HINTS) else [])
        return {"id": ids, "notices": found}

    fields = [StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("license", StringType()), StructField("saved", DoubleType()), StructField("added", ArrayType(StringType()))]
    return map_texts(docs, id_col, text_col, rows, [StructField("notices", ArrayType(StructType(fields)))])
