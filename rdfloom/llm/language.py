"""Language identification from the text, what the markup declares, and the host.

The evidence is fused by Bayes' rule, over the languages a labelled sample has:

* the text: character trigrams under a model of each language. Neighbouring trigrams repeat each other's
  evidence, so a long text counts as much as ``EVIDENCE`` independent ones;
* the declared language, which is right with a probability of ``TRUST``;
* a prior for the host, smoothed over two levels. The languages found in the texts are summed per host, per
  address suffix (``de``, ``org``) and overall; a host with few documents leans on its suffix, a suffix with few
  on the whole. A document does not vote for itself.

Only the model fit uses a sample, of about ``SAMPLE_ROWS`` rows shared out over all labelled languages; the
priors cover all rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.llm.workers import map_batches
from rdfloom.session import freeze

SAMPLE_ROWS = 5_000
EVIDENCE = 50
TRUST = 0.9
STRENGTH = 10.0  # a host's or suffix's prior weighs as much as so many documents
CONFIDENCE = 0.5
_BUCKETS = 1 << 14
_BLOCK = 1 << 20
_SPACE = ord(" ")


def _folding() -> np.ndarray:
    """Lower case for each UTF-16 unit that is a letter, a space for every other."""
    letters = np.full(1 << 16, _SPACE, np.uint16)
    for i in range(0xD800):
        if chr(i).isalpha() and len(low := chr(i).lower()) == 1:
            letters[i] = ord(low)
    return letters


_FOLDED = _folding()


def trigram_counts(text: str | None) -> np.ndarray:
    """How often each bucket of hashed character trigrams with a letter in the middle occurs in a text."""
    counts = np.zeros(_BUCKETS, np.int64)
    units = np.frombuffer(f" {text or ''} ".encode("utf-16-le", "surrogatepass"), np.uint16)
    for start in range(0, len(units) - 2, _BLOCK):
        folded = _FOLDED[units[start : start + _BLOCK + 2]].astype(np.uint32)
        middle = folded[1:-1]
        hashed = ((folded[:-2] * 961 + middle * 31 + folded[2:]) * np.uint32(2654435769)) >> np.uint32(18)
        counts += np.bincount(hashed[middle != _SPACE], minlength=_BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Logarithms of the trigram probabilities of each language."""

    languages: tuple[str, ...]
    logs: np.ndarray  # languages x buckets

    def score(self, text: str | None) -> list[float] | None:
        """The weighed log-likelihood of a text in each language; none for a text without letters."""
        counts = trigram_counts(text)
        total = counts.sum()
        if not total:
            return None
        return (self.logs @ counts * (min(total, EVIDENCE) / total)).tolist()


def _even_share(counts: Sequence[int], total: int) -> float:
    """The most rows to take of each language so that about ``total`` are taken; small languages count whole."""
    left = float(total)
    for i, count in enumerate(sorted(counts)):
        share = left / (len(counts) - i)
        if count > share:
            return share
        left -= count
    return float(max(counts, default=0))


def fit_languages(labelled: DataFrame, text: str = "text", label: str = "lang", sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit the trigram model on about ``sample_rows`` different texts of ``labelled`` that have a label.

    Every labelled language is in the model: each gives an equal share of the sample, or all its texts when
    it has fewer. The sample is drawn by a hash of the text, so reruns fit the same model. However often a text
    is repeated, it counts once.
    """
    known = labelled.select(F.col(text).cast("string").alias("text"), language_tag(F.col(label)).alias("lang")).where(
        "text IS NOT NULL AND lang IS NOT NULL"
    ).withColumn("draw", F.xxhash64("text"))
    sizes = known.select("lang", "draw").distinct().groupBy("lang").agg(F.count("*").alias("rows"), F.min("draw").alias("least")).collect()
    share = _even_share([r["rows"] for r in sizes], sample_rows)
    # The text with the least hash is always drawn, so that no language is missed by chance.
    limits = [(r["lang"], max(r["least"], int(min(share / r["rows"], 1.0) * ((1 << 64) - 1)) - (1 << 63))) for r in sizes]
    limits = [(lang, min(limit, (1 << 63) - 1)) for lang, limit in limits]
    rates = labelled.sparkSession.createDataFrame(limits, "lang string, limit long")
    drawn = known.join(F.broadcast(rates), "lang").where("draw <= limit").groupBy("lang", "draw").agg(F.min("text").alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for body, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                sums[lang] = sums.get(lang, 0) + trigram_counts(body.as_py())
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array(sums, pa.string()), "counts": pa.array([c.tobytes() for c in sums.values()], pa.binary())}
        )

    totals: dict[str, np.ndarray] = {}
    for row in map_batches(drawn.select("text", "lang").repartition(4, "text"), counted, "lang string, counts binary").collect():
        totals[row["lang"]] = totals.get(row["lang"], 0) + np.frombuffer(row["counts"], np.int64)
    languages = tuple(sorted(totals))
    counts = np.array([totals[x] for x in languages]).reshape(-1, _BUCKETS) + 0.5
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)))


def language_tag(declared: Column) -> Column:
    """The primary language of a declared tag (``en`` for ``en-US``); null where there is none."""
    return F.nullif(F.lower(F.regexp_extract(declared.cast("string"), r"^\s*([A-Za-z]{2,3})(?:[-_]|\s*$)", 1)), F.lit(""))


def host_of(url: Column) -> Column:
    """The host of an address, in lower case; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))


def _sums(names: Sequence[str]) -> list[Column]:
    return [F.sum(n).alias(n) for n in names]


def identify(
    rows: DataFrame,
    model: LanguageModel,
    keys: Sequence[str],
    text: str,
    declared: str,
    host: str,
    confidence: float = CONFIDENCE,
    escaped: Column | None = None,
) -> DataFrame:
    """``keys``, ``language``, ``confidence``, ``accepted``: one row per row of ``rows``.

    ``language`` is the most probable one (the first in the alphabet of equals) and ``confidence`` its
    probability. A row is accepted when that reaches ``confidence``. A text without letters, null or empty ones
    too, has no language and is not accepted. Null hosts form one host; a declared language that is null or
    unknown to the model is no evidence. An empty table gives an empty result; other columns are ignored.
    Where ``escaped`` holds, the text has character references as in HTML, which are decoded first.
    """
    n = len(model.languages)
    chances = [f"p{i}" for i in range(n)]
    known = F.create_map(*[x for i, lang in enumerate(model.languages) for x in (F.lit(lang), F.lit(i))]) if n else F.lit(None)
    place = F.coalesce(F.lower(F.col(host).cast("string")), F.lit(""))
    ready = rows.select(
        *keys,
        (known[language_tag(F.col(declared))] if n else F.lit(None)).cast("int").alias("declared"),
        F.substring_index(place, ".", -1).alias("suffix"),
        place.alias("host"),
        F.coalesce(F.lit(False) if escaped is None else escaped, F.lit(False)).alias("escaped"),
        F.col(text).cast("string").alias("text"),
    )

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (unescape(t.as_py() or "") if e else t.as_py() for t, e in zip(batch.column("text"), batch.column("escaped").to_pylist()))
            scores = pa.array([model.score(t) if n else None for t in texts], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], scores], [*batch.schema.names[:-2], "scores"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ready.schema[:-2]) + ", scores array<double>"
    # The likelihoods as shares of one: what the text alone says.
    relative = F.transform("scores", lambda s: F.exp(s - F.array_max("scores")))
    whole = F.aggregate("relative", F.lit(0.0), lambda a, b: a + b)
    voted = freeze(
        map_batches(ready, scored, schema)
        .withColumn("relative", relative)
        .withColumn("whole", whole)
        .select(*keys, "declared", "suffix", "host", *[(F.col("relative")[i] / F.col("whole")).alias(p) for i, p in enumerate(chances)]),
        "languages",
    )
    if not n:
        return voted.select(*keys, F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("confidence"), F.lit(False).alias("accepted"))

    hosts = freeze(voted.groupBy("suffix", "host").agg(*_sums(chances)), "hosts").na.fill(0.0)
    overall = hosts.agg(*_sums(chances)).first()
    votes = sum(v or 0.0 for v in overall)
    base = [((v or 0.0) + 1.0) / (votes + n) for v in overall]

    def smoothed(counts: list[Column], parent: list[Column]) -> list[Column]:
        total = sum(counts, F.lit(STRENGTH))
        return [(c + STRENGTH * p) / total for c, p in zip(counts, parent)]

    suffixes = hosts.groupBy("suffix").agg(*_sums(chances))
    suffixes = suffixes.select("suffix", *[c.alias(f"s{i}") for i, c in enumerate(smoothed([F.col(p) for p in chances], [F.lit(b) for b in base]))])
    priors = hosts.join(suffixes, "suffix").select("suffix", "host", *[F.col(p).alias(f"h{i}") for i, p in enumerate(chances)], *[f"s{i}" for i in range(n)])
    fused = voted.join(priors, ["suffix", "host"])
    others = [F.greatest(F.col(f"h{i}") - F.col(p), F.lit(0.0)) for i, p in enumerate(chances)]
    said = [F.when(F.col("declared").isNull(), 1.0).when(F.col("declared") == i, TRUST).otherwise((1 - TRUST) / max(n - 1, 1)) for i in range(n)]
    weights = [F.col(p) * prior * d for p, prior, d in zip(chances, smoothed(others, [F.col(f"s{i}") for i in range(n)]), said)]
    best = F.array_max("weights")
    found = fused.select(*keys, F.col("p0").isNotNull().alias("has_text"), F.array(*weights).alias("weights")).select(
        *keys,
        F.when(F.col("has_text"), F.array(*map(F.lit, model.languages))[F.array_position("weights", best).cast("int") - 1]).alias("language"),
        F.when(F.col("has_text"), best / F.aggregate("weights", F.lit(0.0), lambda a, b: a + b)).alias("confidence"),
    )
    return found.withColumn("accepted", F.coalesce(F.col("confidence") >= confidence, F.lit(False)))


# What is not text in a page, for a rough reading: whole elements without text, comments and tags.
_MARKUP = r"(?is)<(script|style|nav|footer)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"


def identify_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document and every web page, by ``doc_id`` or ``page_id``.

    A document's source stands for its host, and its label for the declared language.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    html = F.col("html")
    texts = docs.select(
        "doc_id", F.lit(None).cast("long").alias("page_id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host")
    ).unionByName(
        spark.read.parquet(f"{folder}/pages.parquet").select(
            F.lit(None).cast("long").alias("doc_id"),
            "page_id",
            F.regexp_replace(html, _MARKUP, " ").alias("text"),
            F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([\w-]+)", 1).alias("declared"),
            host_of(F.col("url")).alias("host"),
        )
    )
    return identify(texts, fit_languages(docs), ["doc_id", "page_id"], "text", "declared", "host", escaped=F.col("page_id").isNotNull())
