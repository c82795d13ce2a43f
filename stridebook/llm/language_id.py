"""Language identification for web pages by Bayesian fusion of four kinds of evidence.

    P(language | page)  ~  P(text | language) * P(declaration | language) * P(language | host)

The reliability of language declarations is estimated from the input pages. A host's prior comes
from its other pages and is smoothed hierarchically: towards the other hosts in its domain, then the
other domains with the same suffix, and finally the suffix's expected language and the crawl-wide
distribution. Each level excludes the one below it (leave-one-out) to avoid double-counting.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    element_at,
    exp,
    greatest,
    lit,
    log,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from stridebook.llm.batches import to_list_array
from stridebook.llm.distributing import CachedBroadcast, with_batch_columns, store
from stridebook.llm.expressions import let
from stridebook.llm.language_model import UNDETERMINED, LanguageModel
from stridebook.operators.frames import skew_join

# Country-code TLDs with a single dominant language.
SUFFIX_LANGUAGES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy", "ve"),
    "fr": ("fr", "mc", "sn"),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}
# Prior probability that a domain suffix or a declaration indicates the correct language.
_BENEFIT_OF_DOUBT = 0.8

_BOILERPLATE_PATTERN = (
    r"(?is)<(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
    r"|<[^<>]*>|&#?\w{1,32};"
)
_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b[^<>]*?content-language["']?\s+content\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$"


def identify_languages(
    pages: DataFrame, model: LanguageModel, *, smoothing: float = 5.0
) -> DataFrame:
    """Predict the language of each page, given ``page_id``, ``url`` and ``html`` columns.

    Returns ``page_id``, ``host``, ``declared_language``, ``text_language`` (text-only prediction),
    ``language``, its ``confidence``, and all ``probabilities``. ``smoothing`` is the weight of each
    level's prior in the level below, as a pseudo-count of pages.

    A page with null or empty HTML is classified by its URL, and one with no usable URL by its HTML
    and the crawl-wide prior. With neither, its language is ``und``. Ties are broken alphabetically.
    Duplicate rows are all returned and all counted. Other columns are ignored.
    """
    n_langs = len(model.languages)
    languages = lit(model.languages)
    features = store(_extract_page_features(pages, model))
    features = _add_declaration_evidence(features, model.languages, smoothing)
    features = features.withColumn("vote", _soft_vote(col("evidence")))

    pages_with_host = features.filter("host IS NOT NULL")
    hosts = store(
        pages_with_host.groupBy("host").agg(
            _sum_votes("vote", n_langs).alias("of_host")
        )
    )
    global_prior = _posterior_mean(
        _sum_votes("vote", n_langs), array_repeat(lit(1 / n_langs), n_langs), smoothing
    )
    global_prior = lit(features.select(global_prior).first()[0])
    host_priors = _add_host_priors(hosts, global_prior, model.languages, smoothing)

    page_prior = _posterior_mean(
        _leave_one_out("of_host", "vote"), col("prior"), smoothing
    )
    scored_pages = (
        skew_join(pages_with_host, host_priors, ["host"], spread_by="page_id")
        .withColumn("prior", page_prior)
        .drop("of_host")
        .unionByName(features.filter("host IS NULL").withColumn("prior", global_prior))
        .withColumn(
            "belief", zip_with("evidence", "prior", lambda loglik, p: loglik + log(p))
        )
        .withColumn("belief", _softmax(col("belief")))
    )

    def predict_language(scores_col: str, condition: Column) -> Column:
        best_position = array_position(scores_col, array_max(scores_col)).cast("int")
        return when(condition, element_at(languages, best_position)).otherwise(
            UNDETERMINED
        )

    has_evidence = _is_informative(col("evidence")) | col("host").isNotNull()
    return scored_pages.select(
        "page_id",
        "host",
        "declared_language",
        predict_language("of_text", _is_informative(col("of_text"))).alias(
            "text_language"
        ),
        predict_language("belief", has_evidence).alias("language"),
        array_max("belief").alias("confidence"),
        map_from_arrays(languages, "belief").alias("probabilities"),
    )


def _extract_page_features(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Extract each page's host, declared language and text log-likelihoods."""
    broadcast_model = CachedBroadcast(pages.sparkSession, model)

    def score_batch(batch: pa.RecordBatch) -> list:
        scores = broadcast_model.get().log_likelihoods(batch["text"])
        return [
            to_list_array(scores.ravel(), np.arange(len(batch) + 1) * scores.shape[1])
        ]

    def extract_or_null(text: Column, pattern: str) -> Column:
        return nullif(regexp_extract(text, pattern, 1), lit(""))

    declared = coalesce(
        *(extract_or_null(col("html"), pattern) for pattern in _DECLARATION_PATTERNS)
    )
    parsed_pages = pages.select(
        "page_id",
        extract_or_null(lower("url"), _HOST_PATTERN).alias("host"),
        lower(declared).alias("declared_language"),
        regexp_replace("html", _BOILERPLATE_PATTERN, " ").alias("text"),
    )
    return with_batch_columns(
        parsed_pages, score_batch, "of_text array<double>", without=["text"]
    )


def _add_declaration_evidence(
    pages: DataFrame, languages: list[str], smoothing: float
) -> DataFrame:
    """Add ``evidence``, the joint log-likelihood of a page's text and declaration per language."""
    n_langs = len(languages)
    declared = col("declared_language")
    votes = pages.filter(declared.isin(languages)).withColumn(
        "vote", _soft_vote(col("of_text"))
    )
    # Safe to collect: there is at most one row per model language.
    vote_totals = dict(
        votes.groupBy(declared).agg(_sum_votes("vote", n_langs)).collect()
    )
    counts = np.array([vote_totals.get(lang, [0.0] * n_langs) for lang in languages])
    counts += smoothing * (
        _BENEFIT_OF_DOUBT * np.eye(n_langs) + (1 - _BENEFIT_OF_DOUBT) / n_langs
    )
    loglik_matrix = array(*map(lit, np.log(counts / counts.sum(axis=0))))
    declaration_loglik = try_element_at(
        map_from_arrays(lit(languages), loglik_matrix), declared
    )
    joint_loglik = zip_with("of_text", declaration_loglik, lambda x, y: x + y)
    return pages.withColumn("evidence", coalesce(joint_loglik, "of_text"))


def _add_host_priors(
    hosts: DataFrame, global_prior: Column, languages: Sequence[str], smoothing: float
) -> DataFrame:
    """Add each host's ``prior``, derived from its domain, its suffix and the global prior."""
    hosts = hosts.withColumns(
        {
            "domain": regexp_extract(
                "host", rf"(?:^|\.)((?:[^.]+\.)?{_SUFFIX_PATTERN})", 1
            ),
            "suffix": regexp_extract("host", rf"(?:^|\.)({_SUFFIX_PATTERN})", 1),
        }
    )
    enriched_hosts = hosts
    for level in ("domain", "suffix"):
        votes = hosts.groupBy(level).agg(
            _sum_votes("of_host", len(languages)).alias(f"of_{level}")
        )
        enriched_hosts = skew_join(enriched_hosts, votes, [level], spread_by="host")

    tld = substring_index("suffix", ".", -1)
    tld_matches = array(
        *(tld.isin(*SUFFIX_LANGUAGES.get(lang, ())) for lang in languages)
    )
    odds = _BENEFIT_OF_DOUBT / (1 - _BENEFIT_OF_DOUBT)
    prior = _posterior_mean(
        transform(tld_matches, lambda is_match: is_match.cast("int") * odds),
        global_prior,
        1,
    )
    for level, child_level in (("of_suffix", "of_domain"), ("of_domain", "of_host")):
        prior = _posterior_mean(_leave_one_out(level, child_level), prior, smoothing)
    return enriched_hosts.select("host", "of_host", prior.alias("prior"))


def _leave_one_out(total_col: str, excluded_col: str) -> Column:
    return zip_with(total_col, excluded_col, lambda total, excluded: total - excluded)


def _sum_votes(votes_col: str, n_langs: int) -> Column:
    return array(
        *(coalesce(F.sum(col(votes_col)[i]), lit(0.0)) for i in range(n_langs))
    )


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        return aggregate(
            values,
            lit(0.0),
            lambda total, value: total + value,
            lambda total: transform(values, lambda value: value / total),
        )

    return let(weights, divide_by_sum)


def _posterior_mean(votes: Column, prior: Column, strength: float) -> Column:
    """Return the Dirichlet posterior mean, clamping votes that rounding left just below zero."""
    return _normalise(
        zip_with(votes, prior, lambda n, p: greatest(n, lit(0.0)) + strength * p)
    )


def _softmax(logits: Column) -> Column:
    return _normalise(
        let(
            array_max(logits),
            lambda max_logit: transform(logits, lambda x: exp(x - max_logit)),
        )
    )


def _is_informative(logits: Column) -> Column:
    return array_min(logits) < array_max(logits)


def _soft_vote(logits: Column) -> Column:
    """Return a page's softmax distribution over languages, or zeros if all scores are equal."""
    zeros = array_repeat(lit(0.0), size(logits))
    return when(_is_informative(logits), _softmax(logits)).otherwise(zeros)
