"""Resample a corpus to target domain weights by soft membership, using only DataFrame functions.

A naive Bayes classifier, trained on a table of labelled documents, assigns each document a
posterior over the domains. A document sampled at rate r is expected to add r x tokens x posterior
tokens to each domain. Projected gradient descent fits one rate per document so that these sums
meet the targets; each step is one aggregation that collects only a few values per domain.
Tokens are whitespace-separated words.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    split,
    struct,
    transform,
    when,
)

from hazecast.llm.tables import (
    select_corpus_columns,
    stratified_sample,
    split_by_ids,
    stored,
    split_into_passages,
    hash_uniform,
)

log = logging.getLogger(__name__)

NUM_WORD_SLOTS = 2**16
MAX_DOMAINS = 100

# Weight of the cross-domain average when smoothing each domain's word distribution.
_SMOOTHING = 0.1
# A step size of 1 always reduces the loss. Larger ones, evaluated in the same pass, often do better.
_STEP_SIZES = (1.0, 1.5, 2.5, 5.0, 12.0, 40.0)
_STEPS_PER_TABLE = 6


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model with per-domain log-likelihoods for up to ``NUM_WORD_SLOTS`` hash slots."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    likelihoods: DataFrame


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling ``rates``, with the target and expected token counts for each domain.

    ``rates`` has ``doc_id``, ``n_tokens``, ``posteriors`` (a map keyed by domain), ``rate`` and
    ``copies``: the rate after stochastic rounding, which is deterministic given the id and seed.
    ``missed`` maps each out-of-tolerance domain to its expected minus target token count.
    ``kept_share`` is the ratio of expected tokens to all tokens, and ``limiting_domain`` is the
    domain whose size limited the token budget, if any.
    """

    rates: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]
    missed: dict[str, float]
    kept_share: float
    limiting_domain: str | None


def train_domain_classifier(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 10_000
) -> DomainClassifier:
    """Train on at most ``max_training_rows`` documents that have a ``domain`` in ``labels``.

    Null domains are ignored. If there are no labels, the model has a single domain, ``unknown``.
    """
    labels_df = labels.select("doc_id", labels.domain.cast("string").alias("label"))
    sample = stratified_sample(labels_df, max_training_rows)
    doc_counts = sample.totals or {"unknown": 1}
    if len(doc_counts) > MAX_DOMAINS:
        raise ValueError(f"a mixture has at most {MAX_DOMAINS} domains")

    words_df = _explode_word_slots(
        select_corpus_columns(docs).join(broadcast(sample.rows), "doc_id"), "label"
    )
    domain_counts = array(
        *(count_if(words_df.label == domain) for domain in doc_counts)
    )
    counts_df = words_df.dropna().groupBy("slot").agg(domain_counts.alias("counts"))
    counts_df = stored(counts_df, "word-counts")
    totals = counts_df.agg(
        *(F.sum(counts_df.counts[i]) for i in range(len(doc_counts)))
    ).first()

    freqs = [counts_df.counts[i] / (total or 1) for i, total in enumerate(totals)]
    freqs_df = counts_df.select(
        "slot", array(*freqs).alias("own"), sum(freqs).alias("summed")
    )
    smoothing_term = freqs_df.summed * (_SMOOTHING / len(doc_counts))
    log_likelihoods = transform(
        "own", lambda freq: F.log((1 - _SMOOTHING) * freq + smoothing_term)
    )
    log_priors = tuple(
        math.log(count / sum(doc_counts.values())) for count in doc_counts.values()
    )
    return DomainClassifier(
        tuple(doc_counts),
        log_priors,
        freqs_df.select("slot", log_likelihoods.alias("logs")),
    )


def compute_domain_posteriors(
    docs: DataFrame, classifier: DomainClassifier, evidence_words: int = 20
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``posteriors``, an array in classifier domain order.

    Every word is scored. Because words are not independent, a text's mean log-likelihood is
    weighted by at most ``evidence_words`` words, so a mixed-domain text gets partial membership in
    each domain. Null and empty texts have no tokens and fall back to the priors. Rows with the same
    id, including a null id, are aggregated into one document.
    """
    words_df = _explode_word_slots(select_corpus_columns(docs), "doc_id")
    scored_df = words_df.join(broadcast(classifier.likelihoods), "slot", "left")
    sums = [
        F.sum(scored_df.logs[i]).alias(f"sum_{i}")
        for i in range(len(classifier.domains))
    ]
    doc_scores_df = scored_df.groupBy("doc_id").agg(
        F.count("slot").alias("n_tokens"), *sums
    )

    damping = evidence_words / greatest("n_tokens", lit(evidence_words))
    logits = [
        coalesce(f"sum_{i}", lit(0.0)) * damping + log_prior
        for i, log_prior in enumerate(classifier.log_priors)
    ]
    odds = transform("logits", lambda logit: exp(logit - array_max("logits")))
    total_odds = aggregate("odds", lit(0.0), lambda acc, x: acc + x)
    odds_df = doc_scores_df.withColumn("logits", array(*logits)).withColumn(
        "odds", odds
    )
    posteriors = transform("odds", lambda x: x / total_odds)
    return odds_df.select("doc_id", "n_tokens", posteriors.alias("posteriors"))


def fit_mixture(
    memberships: DataFrame,
    domains: Sequence[str],
    weights: Mapping[str, float],
    token_share: float | None = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int = 60,
    seed: int = 0,
) -> Mixture:
    """Fit sampling rates in [0, ``max_rate``] to the output of :func:`compute_domain_posteriors`.

    The token budget is ``token_share`` of all tokens, split across domains by ``weights``. If
    ``token_share`` is None, the budget is the most the scarcest domain allows at ``max_rate``.
    Unweighted domains get a target of zero, and the weights of empty domains are redistributed to
    the others. If no weight remains, the corpus keeps its original proportions.
    Squared errors are normalised by domain size, which makes 1 a safe step size. Fitting stops when
    every domain's error is within ``tolerance`` times the budget, when the loss stops decreasing,
    or after ``max_steps``. Warnings are logged for missed targets, weighted domains without tokens,
    unweighted domains and a domain that limits the budget. Documents without tokens get rate 0,
    and empty input produces no rows.
    """
    if token_share is None and math.isinf(max_rate):
        raise ValueError("without a token_share, max_rate must be finite")
    limits = [max_rate] if token_share is None else [token_share, max_rate]
    if min(limits) <= 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            "token_share and max_rate must be positive and weights not negative"
        )
    df = stored(memberships, "memberships")
    [sizes] = _expected_domain_tokens(df, [lit(1.0)], len(domains))
    effective_weights = [
        weights.get(domain, 0.0) if size else 0.0
        for domain, size in zip(domains, sizes)
    ]
    effective_weights = effective_weights if any(effective_weights) else sizes
    shares = [weight / (sum(effective_weights) or 1) for weight in effective_weights]
    limiting_domain = None
    if token_share is None:
        supply_ratios = {
            d: n / sum(sizes) / share
            for d, n, share in zip(domains, sizes, shares)
            if share
        }
        limiting_domain = min(supply_ratios, key=supply_ratios.get, default=None)
        token_share = max_rate * supply_ratios.get(limiting_domain, 1.0)
    budget = token_share * sum(sizes)
    initial_rate = float(min(token_share, max_rate))
    targets = [budget * share for share in shares]
    df = df.withColumn("rate", lit(initial_rate))

    def compute_residuals(totals: list[float]) -> list[float]:
        return [
            (total - target) / (size or 1)
            for total, target, size in zip(totals, targets, sizes)
        ]

    def compute_loss(totals: list[float]) -> float:
        return sum(
            size * residual**2
            for size, residual in zip(sizes, compute_residuals(totals))
        )

    totals = [initial_rate * size for size in sizes]
    for step in range(1, max_steps + 1):
        if all(
            abs(total - target) <= tolerance * budget
            for total, target in zip(totals, targets)
        ):
            break
        gradient = sum(
            df.posteriors[i] * residual
            for i, residual in enumerate(compute_residuals(totals))
        )
        gradient_df = df.withColumn("gradient", gradient)
        candidate_rates = [
            least(
                greatest(gradient_df.rate - step_size * gradient_df.gradient, lit(0.0)),
                lit(max_rate),
            )
            for step_size in _STEP_SIZES
        ]
        results = zip(
            _expected_domain_tokens(gradient_df, candidate_rates, len(domains)),
            candidate_rates,
        )
        best_totals, rate = min(results, key=lambda result: compute_loss(result[0]))
        if compute_loss(best_totals) > (1 - tolerance) * compute_loss(totals):
            break
        totals, df = best_totals, gradient_df.withColumn("rate", rate).drop("gradient")
        if step % _STEPS_PER_TABLE == 0:
            df = stored(df, "rates")

    rate = when(df.n_tokens > 0, df.rate).otherwise(0.0)
    rates_df = df.select(
        "doc_id",
        "n_tokens",
        map_from_arrays(lit(list(domains)), "posteriors").alias("posteriors"),
        rate.alias("rate"),
        floor(rate + hash_uniform(lit(seed), "doc_id")).cast("int").alias("copies"),
    )
    present_domains = {domain for domain, size in zip(domains, sizes) if size}
    if missing_domains := [
        domain
        for domain, weight in weights.items()
        if weight and domain not in present_domains
    ]:
        log.warning(
            "the mixture lacks %s: no tokens were found", ", ".join(missing_domains)
        )
    missed_targets = {}
    for domain, total, target in zip(domains, totals, targets):
        if abs(total - target) > tolerance * budget:
            missed_targets[domain] = total - target
            log.warning(
                "%s misses its target: %.0f tokens instead of %.0f",
                domain,
                total,
                target,
            )
    for domain, size, share in zip(domains, sizes, shares):
        if size and not share and domain not in weights:
            log.warning(
                "%s has no weight, so its %.0f tokens are left out", domain, size
            )
    kept_share = sum(totals) / sum(sizes) if any(sizes) else 1.0
    if limiting_domain and token_share < 1 - tolerance:
        log.warning(
            "%s limits the mixture to %.1f%% of all tokens",
            limiting_domain,
            100 * kept_share,
        )
    tokens_by_domain = (dict(zip(domains, tokens)) for tokens in (targets, totals))
    return Mixture(
        rates_df, *tokens_by_domain, missed_targets, kept_share, limiting_domain
    )


def resample(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row of ``docs``, the corpus the mixture was fitted on, ``copies`` times.

    All columns are preserved. Nearly all rows with zero or one copy are handled without a shuffle.
    """
    copies_df = mixture.rates.select(col("doc_id").alias("drawn_id"), "copies")
    sampled_df, _ = split_by_ids(
        docs, "doc_id", copies_df.where("copies > 0").select("drawn_id")
    )
    unresolved_df, single_copy_df = split_by_ids(
        sampled_df, "doc_id", copies_df.where("copies != 1").select("drawn_id")
    )
    packed_df = unresolved_df.select("doc_id", struct("*").alias("row"))
    joined_df = packed_df.join(
        copies_df.where("copies > 0"), col("doc_id").eqNullSafe(col("drawn_id"))
    )
    repeated_df = joined_df.select("row", explode(sequence(lit(1), "copies")))
    return single_copy_df.union(repeated_df.select("row.*"))


def _explode_word_slots(docs: DataFrame, key_col: str) -> DataFrame:
    """Return one row per word with its hash ``slot``. Texts without words get a null slot."""
    passages_df = docs.select(
        key_col, explode(split_into_passages(r"\S")).alias("passage")
    )
    words_df = passages_df.select(
        key_col, explode_outer(split("passage", r"\s+")).alias("word")
    )
    slot = when(words_df.word != "", pmod(F.hash("word"), lit(NUM_WORD_SLOTS)))
    return words_df.select(key_col, slot.alias("slot"))


def _expected_domain_tokens(
    df: DataFrame, rates: list[Column], n_domains: int
) -> list[list[float]]:
    """Return the expected token count per domain for each of the given rate columns."""
    sampled_tokens = [
        (rate * col("n_tokens")).alias(f"drawn_{i}") for i, rate in enumerate(rates)
    ]
    tokens_df = df.select(*sampled_tokens, "posteriors")
    agg_exprs = (
        f"array({', '.join(f'sum(drawn_{i} * posteriors[{d}])' for d in range(n_domains))})"
        for i in range(len(rates))
    )
    return [
        [total or 0.0 for total in totals]
        for totals in tokens_df.selectExpr(*agg_exprs).first()
    ]
