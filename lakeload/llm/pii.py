"""Personal data in texts: known formats, and identifiers found by the words before them.

Matches of known formats are seeds. The two words before a seed form a pattern, or a single word
that starts the line, as the label in a form; a pattern that
often precedes seeds is trusted, what else it precedes gains confidence, and that in turn raises
other patterns. After a few rounds the trusted patterns mark identifiers of unknown format.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.workspace import cut_lineage

KINDS = ("email", "ip", "card", "phone")
FOUND = "id"
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
EDGES = "\"'`.,;:!?()[]{}<>=#*$%&|"
SPAN = "array<struct<start:int,end:int,kind:string,value:string,context:string>>"
Span = tuple[int, int, str]


def emails(text: str) -> Iterator[Span]:
    """Every @ with a domain is tried once, with the longest local part that is still free."""
    free = 0
    for m in DOMAIN.finditer(text):
        low = max(free, text.rfind("@", free, m.start()) + 1)
        start = low + len(text[low : m.start()].rstrip(LOCAL))
        if start < m.start():
            yield start, m.end(), "email"
            free = m.end()


def addresses(text: str) -> Iterator[Span]:
    """Runs of dotted numbers, taken four at a time."""
    for m in DOTTED.finditer(text):
        parts, at = m[0].split("."), m.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                yield at, end, "ip"
            at = end + 1


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def known_spans(text: str) -> list[Span]:
    """All spans of the known formats, by start and then in the order of KINDS."""
    out = list(emails(text)) if "@" in text else []
    out += addresses(text)
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            out.append((m.start(), m.end(), "card"))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            out.append((m.start(), m.end(), "phone"))
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def context(text: str, start: int) -> str:
    """The two words before a place on its line, in lower case; empty if there are fewer.

    The start of the line counts as a word before its first one, written as a line break.
    """
    low = max(0, start - 80)
    _, line_break, line = text[low:start].rpartition("\n")
    words = [w.strip(EDGES) or w for w in line.lower().split()[-2:]]
    if len(words) == 1 and (line_break or low == 0):
        words.insert(0, "\n")
    return " ".join(words) if len(words) == 2 and not any(c.isdigit() for w in words for c in w) else ""


def candidates(text: str, known: list[Span]) -> Iterator[Span]:
    """Words of 6 to 64 characters with four digits or more that no known span touches."""
    taken = iter([*known, (len(text) + 1, len(text) + 1, "")])
    span = next(taken)
    for m in WORD.finditer(text):
        word = m[0]
        if not 6 <= len(word) <= 80 or sum(c.isdigit() for c in word) < 4:
            continue
        start = m.start() + len(word) - len(word.lstrip(EDGES))
        end = start + len(word.strip(EDGES))
        while span[1] <= start:
            span = next(taken)
        if end <= span[0] and 6 <= end - start <= 64:
            yield start, end, ""


def extract(docs: DataFrame, key: str) -> DataFrame:
    """``key`` and the arrays ``known`` and ``open`` of every whole text."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([
            ("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("value", pa.string()), ("context", pa.string())
        ]))
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                text = text or ""
                known = known_spans(text)
                rest = candidates(text, known) if re.search("[0-9]", text) else ()
                rows.append([
                    [(s, e, k, text[s:e], context(text, s)) for s, e, k in spans] for spans in (known, rest)
                ])
            yield pa.RecordBatch.from_arrays(
                [batch[0], *(pa.array([[dict(zip(("start", "end", "kind", "value", "context"), x, strict=True)) for x in r[i]]
                                       for r in rows], kind) for i in (0, 1))],
                names=[key, "known", "open"],
            )

    narrow = docs.select(key, "text")
    kind = narrow.schema[key].dataType.simpleString()
    return narrow.mapInArrow(scanned, f"`{key}` {kind}, known {SPAN}, open {SPAN}")


def trusted_contexts(found: DataFrame, rounds: int, trust: float, support: int) -> DataFrame:
    """Contexts whose instances are mostly personal data, by rounds over the graph of both.

    A context scores the mean confidence of its distinct instances, with two imaginary instances
    of confidence 0; an instance has the score of its best context, seeds always 1. ``support`` is
    the number of distinct seeds a context needs.
    """
    spans = found.select(F.explode(F.concat("known", "open")).alias("s")).select("s.context", "s.value", (F.col("s.kind") != "").alias("seed"))
    graph = cut_lineage(spans.where("context != ''").groupBy("context", "value").agg(F.max("seed").alias("seed")))
    sure = graph.select("context", "value", "seed", F.col("seed").cast("double").alias("confidence"))
    for _ in range(rounds):
        scores = sure.groupBy("context").agg((F.sum("confidence") / (F.count("*") + 2)).alias("score"))
        best = graph.join(scores, "context").groupBy("value").agg(F.max("score").alias("score"), F.max("seed").alias("known"))
        sure = graph.join(best, "value").select(
            "context", "value", "seed", F.when(F.col("known"), 1.0).otherwise(F.col("score")).alias("confidence")
        )
    scored = sure.groupBy("context").agg(
        (F.sum("confidence") / (F.count("*") + 2)).alias("score"), F.count(F.when(F.col("seed"), 1)).alias("seeds")
    )
    return scored.where((F.col("score") >= trust) & (F.col("seeds") >= support)).select("context")


def find_personal_data(docs: DataFrame, *, key: str = "doc_id", rounds: int = 3, trust: float = 0.6, support: int = 5) -> DataFrame:
    """``key``, ``known`` (spans of known formats) and ``discovered`` (further identifiers).

    Both are arrays of (start, end, kind, value, context), offsets in characters, end exclusive;
    empty arrays for NULL, empty and clean texts. ``key`` must be unique; repeated rows with equal
    keys share their discovered spans. Other columns are ignored.
    """
    found = cut_lineage(extract(docs, key))
    contexts = trusted_contexts(found, rounds, trust, support)
    more = (
        found.select(F.col(key), F.explode("open").alias("s")).withColumn("context", F.col("s.context"))
        .join(contexts, "context").groupBy(key)
        .agg(F.sort_array(F.collect_set(F.col("s").withField("kind", F.lit(FOUND)))).alias("discovered"))
    )
    joined = found.select(key, "known").join(more, key, "left")
    return joined.withColumn("discovered", F.coalesce("discovered", F.array().cast(SPAN)))


def mask(docs: DataFrame, spans: DataFrame, *, key: str = "doc_id") -> DataFrame:
    """Replace every span of ``find_personal_data`` in ``text`` by its kind in angle brackets.

    Overlapping spans are replaced as one, named for the first. All columns stay.
    """
    both = spans.select(F.col(key).alias("_key"), F.concat("known", "discovered").alias("_spans")).where(F.size("_spans") > 0)
    both = both.select("_key", F.sort_array("_spans").alias("_spans")).dropDuplicates(["_key"])
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    cut = lambda a, b: F.substr(F.col("text"), a + 1, F.greatest(b - a, F.lit(0)))
    step = lambda done, s: F.struct(
        F.when(s["start"] < done["at"], done["out"])
        .otherwise(F.concat(done["out"], cut(done["at"], s["start"]), F.lit("<"), s["kind"], F.lit(">"))).alias("out"),
        F.greatest(done["at"], s["end"]).alias("at"),
    )
    masked = F.aggregate("_spans", start, step, lambda done: F.concat(done["out"], cut(done["at"], F.length("text"))))
    joined = docs.join(both, F.col(key) == F.col("_key"), "left")
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(masked)).select(*docs.columns)
