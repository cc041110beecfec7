"""Unsupervised entity resolution for holder names.

Uses the Fellegi-Sunter model ("A Theory for Record Linkage", 1969). Names that differ only in
case, accents or punctuation are treated as known matches and used to estimate the m-probabilities
of sharing processes, states and substances. Random pairs are used to estimate the u-probabilities.
Candidate pairs (typos, or one name extending another) are then scored against both distributions.
Short names are more often similar by chance, so their pairs get separate match kinds and priors.
"""

import math
from collections import Counter, defaultdict
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lead,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from orebook.functions.aggregates import most_frequent
from orebook.functions.encoding import repair_mojibake
from orebook.functions.text import name_key
from orebook.operators.columns import union_all
from orebook.operators.dedup import keep_first
from orebook.operators.graphs import connected_components
from orebook.operators.joins import lookup_join
from orebook.operators.missing import sentinel_to_null
from orebook.operators.similarity import edit_distance_pairs
from orebook.plans.holders.names import (
    MAX_EDIT_DISTANCE,
    MIN_COMPARED_LENGTH,
    is_holder_name,
    with_canonical_spelling,
)
from orebook.register import PLACEHOLDER, PROCESS_KEY
from orebook.runtime import collect_bounded, materialize, run_concurrently

SURE, CHANCE = "respelt", "chance"
MIN_PROBABILITY = 0.5
EM_STEPS = 100

# Binary comparisons between a less frequent name and its more frequent candidate match.
_EVIDENCE = (
    "bool_or(trait.kind = 'process' AND is_shared)",
    "bool_and(trait.kind != 'state' OR is_shared)",
    "bool_and(trait.kind != 'substance' OR is_shared)",
    "is_much_rarer",
)
_N_PATTERNS = 2 ** len(_EVIDENCE)
_N_KINDS = 2 + 2 * (MAX_EDIT_DISTANCE + 1)


def resolve_holders(records: DataFrame) -> DataFrame:
    """Resolve each name in (numero, ano, uf, subs, nome) records to a holder identity.

    `holder_nome` is the holder's most frequent name and `holder_id` is its hash. `matched_nome`,
    `match_kind` and `probability` describe how a name was linked. Each name links to at most one
    more frequent name, so a single noisy record cannot merge two large holders.
    """
    mentions = materialize(
        sentinel_to_null(records.filter(is_holder_name()), [PLACEHOLDER], ["subs"])
        .groupBy("nome", *PROCESS_KEY, "uf", "subs")
        .agg(count("*").alias("n_records"))
    )
    names, features = run_concurrently(
        records.sparkSession,
        lambda: materialize(_build_name_profiles(mentions)),
        lambda: materialize(_extract_features(mentions)),
    )
    pairs = materialize(
        _with_match_patterns(_generate_candidate_pairs(names), features)
    )
    counts = pairs.groupBy("match_kind", "pattern").count()
    posteriors = match_probabilities(
        collect_bounded(counts, _N_KINDS * _N_PATTERNS, "patterns")
    )
    probability = lit(None)
    for kind, by_pattern in posteriors.items():
        posterior = lit(by_pattern)[col("pattern")]
        probability = when(col("match_kind") == kind, posterior).otherwise(probability)
    likely_pairs = pairs.withColumn("probability", probability).filter(
        f"probability > {MIN_PROBABILITY}"
    )
    matches = keep_first(
        likely_pairs, ["nome"], [desc("probability"), "matched_nome"]
    ).drop("pattern")
    return _resolve_identities(
        materialize(names.select("nome", "n_records").join(matches, "nome", "left"))
    )


def match_probabilities(counts: list[tuple[str, int, int]]) -> dict[str, list[float]]:
    """Estimate the match probability per kind and pattern from (kind, pattern, pair count) rows.

    The m- and u-probabilities come from the known matches and the random pairs, respectively.
    The match prior of every other kind is fitted by expectation maximization.
    """
    counts_by_kind = defaultdict(Counter)
    for kind, pattern, n_pairs in counts:
        counts_by_kind[kind][pattern] = n_pairs
    m_probs, u_probs = (
        _smoothed_frequencies(counts_by_kind.pop(kind, Counter()))
        for kind in (SURE, CHANCE)
    )
    posteriors = {SURE: [1.0] * _N_PATTERNS}
    for kind, pattern_counts in counts_by_kind.items():
        prior = 0.5
        for _ in range(EM_STEPS):
            posteriors[kind] = [
                prior * m_prob / (prior * m_prob + (1 - prior) * u_prob)
                for m_prob, u_prob in zip(m_probs, u_probs, strict=True)
            ]
            expected_matches = sum(
                posteriors[kind][pattern] * n for pattern, n in pattern_counts.items()
            )
            prior = (expected_matches + 1) / (pattern_counts.total() + 2)
    return posteriors


def _smoothed_frequencies(pattern_counts: Counter) -> list[float]:
    """Return relative pattern frequencies, with one pseudocount spread assuming independent bits."""
    total = pattern_counts.total() + 1

    def bit_probability(pattern: int, bit: int) -> float:
        n_agreeing = sum(
            n for other, n in pattern_counts.items() if not (other ^ pattern) >> bit & 1
        )
        return (n_agreeing + 0.5) / total

    def prior(pattern: int) -> float:
        return math.prod(bit_probability(pattern, bit) for bit in range(len(_EVIDENCE)))

    return [
        (pattern_counts[pattern] + prior(pattern)) / total
        for pattern in range(_N_PATTERNS)
    ]


def _build_name_profiles(mentions: DataFrame) -> DataFrame:
    """Build one profile per name, in any script. A name with no alphanumerics is its own key."""
    names = mentions.groupBy("nome").agg(F.sum("n_records").alias("n_records"))
    normalized = names.withColumn(
        "name_key", name_key(coalesce(repair_mojibake("nome"), "nome"), True)
    )
    keyed = normalized.withColumn("name_key", expr("IF(name_key = '', nome, name_key)"))
    profile = struct("nome", "n_records", length("name_key").alias("length"))
    return with_canonical_spelling(keyed).withColumn("profile", profile)


def _extract_features(mentions: DataFrame) -> DataFrame:
    """Return one `trait` row per distinct process, state and substance of each name.

    The name itself is also a feature, so that names with no other features are still scored.
    """
    feature_map = "map('process', numero || '/' || ano, 'state', uf, 'substance', subs, 'name', nome)"
    features = mentions.selectExpr("nome", f"explode({feature_map}) AS (kind, value)")
    return (
        features.dropna()
        .select("nome", struct("kind", "value").alias("trait"))
        .distinct()
    )


def _generate_candidate_pairs(names: DataFrame) -> DataFrame:
    """Generate pairs of a rarer `nome` and a more frequent `matched_nome`, with `match_kind`."""
    canonical = names.filter("nome = usual_nome").select("name_key", "profile")
    known_matches = lookup_join(
        names.filter("nome != usual_nome").selectExpr("name_key", "profile AS a"),
        canonical.toDF("name_key", "b"),
        ["name_key"],
    ).selectExpr("a", "b", f"'{SURE}' AS match_kind")
    other_pairs = run_concurrently(
        names.sparkSession,
        partial(_generate_random_pairs, canonical),
        *(
            partial(_find_typo_pairs, canonical, n_edits)
            for n_edits in range(1, MAX_EDIT_DISTANCE + 1)
        ),
        partial(_find_name_extensions, canonical),
    )
    pairs = union_all([known_matches, *other_pairs])
    a_is_rarer = "(-a.n_records, a.nome) > (-b.n_records, b.nome)"
    is_short = f"least(a.length, b.length) < {MIN_COMPARED_LENGTH}"
    needs_scoring = f"match_kind NOT IN ('{SURE}', '{CHANCE}')"
    return materialize(
        pairs.selectExpr(
            f"IF({a_is_rarer}, a.nome, b.nome) AS nome",
            f"IF({a_is_rarer}, b.nome, a.nome) AS matched_nome",
            f"match_kind || IF({is_short} AND {needs_scoring}, '_short', '') AS match_kind",
            "least(a.n_records, b.n_records) * 5 <= a.n_records + b.n_records AS is_much_rarer",
        )
    )


def _generate_random_pairs(canonical: DataFrame) -> DataFrame:
    """Pair each name with the next in hash order, within buckets of about 1,000 names."""
    name_hash = xxhash64("name_key")
    bucket_window = Window.partitionBy(
        pmod(name_hash, canonical.count() // 1000 + 1)
    ).orderBy(name_hash)
    pairs = canonical.select("profile", lead("profile").over(bucket_window)).toDF(
        "a", "b"
    )
    return pairs.filter("b IS NOT NULL").withColumn("match_kind", lit(CHANCE))


def _find_typo_pairs(canonical: DataFrame, n_edits: int) -> DataFrame:
    """Find pairs at edit distance `n_edits` where most of the name and all its digits match.

    A different number indicates a sister company rather than a typo.
    """
    keys = canonical.select("name_key").filter(length("name_key") > 2 * n_edits)
    return (
        edit_distance_pairs(keys, n_edits)
        .filter(col("n_edits") == n_edits)
        .filter(
            "regexp_replace(text_a, '[^0-9]', '') = regexp_replace(text_b, '[^0-9]', '')"
        )
        .join(canonical.toDF("text_a", "a"), "text_a")
        .join(canonical.toDF("text_b", "b"), "text_b")
        .selectExpr("a", "b", "'typos_' || n_edits AS match_kind")
    )


def _find_name_extensions(canonical: DataFrame) -> DataFrame:
    """Find names that append words to another name by joining on each whole-word prefix."""
    prefixes = (
        canonical.selectExpr(
            "name_key", "profile AS a", "posexplode(split(name_key, ' '))"
        )
        .withColumn("stem", expr("substring_index(name_key, ' ', pos)"))
        .filter(f"pos > 0 AND length(name_key) > length(stem) + {MAX_EDIT_DISTANCE}")
    )
    prefix_matches = lookup_join(
        prefixes.select("stem", "a"), canonical.toDF("stem", "b"), ["stem"]
    )
    return prefix_matches.selectExpr("a", "b", "'extended' AS match_kind")


def _with_match_patterns(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """Encode each pair's comparison vector as a `pattern` bitmask, using exact feature matches."""
    matched_features = features.selectExpr(
        "nome AS matched_nome", "trait", "TRUE AS is_shared"
    )
    pattern = " + ".join(
        f"IF({condition}, {1 << bit}, 0)" for bit, condition in enumerate(_EVIDENCE)
    )
    return (
        lookup_join(features, pairs, ["nome"])
        .join(matched_features, ["matched_nome", "trait"], "left")
        .fillna({"is_shared": False})
        .groupBy(*pairs.columns)
        .agg(expr(f"{pattern} AS pattern"))
        .drop("is_much_rarer")
    )


def _resolve_identities(names: DataFrame) -> DataFrame:
    """Cluster matches into connected components and label each with its most frequent name."""
    edges = names.selectExpr("nome AS src", "coalesce(matched_nome, nome) AS dst")
    members = names.join(connected_components(edges).toDF("nome", "component"), "nome")
    holders = members.groupBy("component").agg(
        most_frequent("nome", "n_records").alias("holder_nome"),
        count("*").alias("n_names"),
    )
    return lookup_join(members, materialize(holders), ["component"]).selectExpr(
        "nome",
        "md5(holder_nome) AS holder_id",
        "holder_nome",
        "n_names",
        "n_records",
        "matched_nome",
        "match_kind",
        "probability",
    )
