"""License detection by diagonal voting, using only native Spark expressions.

Each word n-gram in a document is hashed and joined to the template n-grams. Each hit is a *vote*
for a diagonal, defined as the document position minus the template position. An exact copy puts
all its votes on one diagonal, and each inserted or deleted word shifts the remaining votes to an
adjacent one. Nearby diagonals are therefore merged into bands, and the span of each band is
verified word by word. Only votes are shuffled, never the document text.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    flatten,
    inline,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from stridebook.llm.license_templates import TEMPLATES, Template
from stridebook.sinks.tables import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BROADCAST_WORDS = 200_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    ngram_size: int = 3,
    max_drift: int = 6,
) -> DataFrame:
    """Scan each row's full ``text`` and return ``doc_id``, ``n_words`` and sorted ``matches``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    match has a zero-based word range ``[start, stop)``, the ``template`` index, its ``label`` and
    a ``score`` of at most 1. Matches may overlap. A single edit may insert or delete up to
    ``max_drift`` words. Null or empty text has no words and no matches. Duplicate rows and rows
    with null ids are scanned independently. Other columns are ignored.
    """
    lengths = [
        len(re.findall(_WORD_PATTERN, template.wording.lower()))
        for template in templates
    ]
    if not lengths or not all(lengths):
        raise ValueError("give at least one template, and at least one word in each")
    # A template with fewer than ngram_size words becomes a single, shorter n-gram.
    sizes = sorted({min(ngram_size, length) for length in lengths})
    template_ngrams = _template_ngrams(docs.sparkSession, templates, sizes)
    if sum(lengths) <= _BROADCAST_WORDS:
        template_ngrams = broadcast(template_ngrams)

    doc_ngrams = _explode_ngrams(
        docs.select("doc_id", "text", monotonically_increasing_id().alias("row")), sizes
    )
    # Keep each document's first n-gram even if unmatched, so the input is scanned only once.
    is_first = coalesce("place", lit(0)) == 0
    votes = materialize(
        doc_ngrams.join(template_ngrams, "gram", "left")
        .filter(col("template").isNotNull() | is_first)
        .withColumn("verbatim", _ngram_text(sizes) == col("spelled"))
        .drop("gram", "ahead", "spelled")
    )
    spans = _verify_bands(
        _group_diagonal_bands(votes.filter("template IS NOT NULL"), max_drift)
    )
    labels = lit([template.label for template in templates])
    match = struct(
        "start", "stop", "template", labels[col("template")].alias("label"), "score"
    )
    matches = spans.groupBy("row").agg(sort_array(collect_list(match)).alias("matches"))
    return (
        votes.select("row", "doc_id", "n_words")
        .distinct()
        .join(matches, "row", "left")
        .select("doc_id", "n_words", coalesce("matches", array()).alias("matches"))
    )


def _explode_ngrams(texts: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Explode ``text`` into one row per word position and n-gram ``size``.

    ``place`` is the position, ``ahead`` holds the words from there, and ``gram`` is the hash.
    """
    text = translate(
        coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    other_cols = [name for name in texts.columns if name != "text"]
    max_size = max(sizes)
    shifted = (
        F.slice("words", n + 1, size("words")).alias(f"word{n}")
        for n in range(max_size)
    )
    return (
        texts.select(
            *other_cols, regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words")
        )
        .select(
            *other_cols,
            size("words").cast("bigint").alias("n_words"),
            arrays_zip(*shifted).alias("runs"),
        )
        .select(
            *other_cols, "n_words", posexplode_outer("runs").alias("place", "ahead")
        )
        .withColumn("size", explode(lit(list(sizes))))
        .withColumn("gram", xxhash64("size", *_ngram_words(sizes)))
    )


def _ngram_words(sizes: Sequence[int]) -> list[Column]:
    return [when(col("size") > n, col(f"ahead.word{n}")) for n in range(max(sizes))]


def _ngram_text(sizes: Sequence[int]) -> Column:
    return concat_ws(" ", *_ngram_words(sizes))


def _template_ngrams(
    spark: SparkSession, templates: Sequence[Template], sizes: Sequence[int]
) -> DataFrame:
    """Return every template n-gram, with its word position as ``template_place``."""
    wordings = lit([template.wording for template in templates])
    min_scores = lit([float(template.min_score) for template in templates])
    texts = spark.range(1, numPartitions=1).select(
        posexplode(wordings).alias("template", "text")
    )
    return (
        _explode_ngrams(texts, sizes)
        .filter(col("size") == least("n_words", lit(max(sizes))))
        .filter("place + size <= n_words")
        .select(
            "gram",
            "template",
            col("place").alias("template_place"),
            col("n_words").alias("template_words"),
            min_scores[col("template")].alias("min_score"),
            _ngram_text(sizes).alias("spelled"),
        )
    )


def _group_diagonal_bands(votes: DataFrame, max_drift: int) -> DataFrame:
    """Group nearby diagonals into bands and collect each band's ``votes`` in document order."""
    group_cols = ["row", "template", "template_words", "min_score"]
    vote = struct("place", "template_place", "size", "verbatim")
    diagonals = votes.groupBy(
        *group_cols, expr("place - template_place").alias("diagonal")
    ).agg(collect_list(vote).alias("votes"))
    window = Window.partitionBy(*group_cols).orderBy("diagonal")
    drift = col("diagonal") - lag("diagonal").over(window)
    is_same_band = (col("min_score") < 1) & (drift <= max_drift)
    return (
        diagonals.withColumn(
            "band", F.sum(when(is_same_band, 0).otherwise(1)).over(window)
        )
        .groupBy(*group_cols, "band")
        .agg(sort_array(flatten(collect_list("votes"))).alias("votes"))
    )


def _verify_bands(bands: DataFrame) -> DataFrame:
    """Score bands by the template words matched in order, and keep those reaching ``min_score``."""

    def extend_alignment(acc: Column, vote: Column) -> Column:
        stop = vote.place + vote.size
        template_stop = vote.template_place + vote.size
        new_words = least(vote.size, stop - acc.stop, template_stop - acc.reach)
        extended = struct(
            coalesce(acc.start, vote.place).alias("start"),
            stop.alias("stop"),
            template_stop.alias("reach"),
            (acc.words + new_words).alias("words"),
        )
        return when(vote.verbatim & (new_words > 0), extended).otherwise(acc)

    initial = expr(
        "named_struct('start', CAST(NULL AS INT), 'stop', 0, 'reach', 0, 'words', 0)"
    )
    return (
        bands.select("*", inline(array(aggregate("votes", initial, extend_alignment))))
        .withColumn("score", expr("words / greatest(template_words, stop - start)"))
        .filter("score >= min_score")
    )
