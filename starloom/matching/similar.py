"""Find likely duplicate accounts by fuzzy name matching.

Two accounts are candidates if, in any of their versions, they have the same city and their names
match apart from case, accents, spacing, punctuation, a typo or additional names. All names use the
same candidate generation and similarity score. Accounts that never had a city are not matched,
because a name alone is shared by too many different people.

Symmetric-delete blocking avoids an all-pairs comparison. Two names that differ by a typo become
equal after deleting at most one letter from each, so names are indexed and probed by their deletion
variants. Each blocking key has one representative name, and each name is represented by its lowest
account id, so 1,000 accounts of one person produce 999 matches that connect them all.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import normalized_words
from starloom.operators.components import find_connected_components
from starloom.operators.latest import latest_by_key
from starloom.operators.lookup import lookup
from starloom.storage.scratch import pin

MIN_SIMILARITY = 0.85
ADDED_NAME_FACTOR = 0.95

# One deletion on each side gives an edit distance of at most two.
_MAX_EDITS = 2


def find_similar_accounts(
    customer_versions: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return pairs ``customer_a`` < ``customer_b`` with the names and city they matched on.

    ``match_kind`` is ``same_name``, ``typing_slip`` or ``added_name``. ``similarity`` is the
    fraction of both names' letters unaffected by a typo, multiplied by ``ADDED_NAME_FACTOR`` if one
    name has extra words. ``group_id`` is the minimum account id in the pair's connected component.
    """
    account_names = _hash_account_names(customer_versions)
    representatives = pin(
        account_names.groupBy("name_id").agg(F.min("account").alias("account"))
    )
    exact_matches = (
        lookup(
            account_names, representatives.toDF("name_id", "match"), "name_id", "inner"
        )
        .where("account.letters = match.letters AND account.place = match.place")
        .selectExpr("account", "match", "1D AS similarity", "'same_name' AS match_kind")
    )
    matches = exact_matches.unionByName(_find_fuzzy_matches(representatives)).where(
        F.col("similarity") >= min_similarity
    )
    pairs = pin(
        _select_best_matches(matches.where("account.customer_id != match.customer_id"))
    )
    groups = find_connected_components(pairs.select("customer_a", "customer_b"))
    return lookup(pairs, groups.toDF("customer_b", "group_id"), "customer_b")


def _hash_account_names(customer_versions: DataFrame) -> DataFrame:
    """Normalise every name and city pair in an account's history and hash it to a ``name_id``."""
    raw_names = (
        customer_versions.select("customer_id", "name", "city").dropna().distinct()
    )
    normalised = pin(
        raw_names.withColumns(
            {
                "words": normalized_words("name"),
                "place": _concat_words(normalized_words("city")),
            }
        ).withColumn("letters", _concat_words(F.col("words")))
    )
    return normalised.where("letters != '' AND place != ''").select(
        F.xxhash64("letters", "place").alias("name_id"),
        F.struct(*normalised.columns).alias("account"),
    )


def _find_fuzzy_matches(names: DataFrame) -> DataFrame:
    """Generate candidate pairs from blocking keys and score them.

    Each name has many keys, so only hashes are shuffled; candidates are then verified on the text.
    """
    full_name = F.col("account.letters")
    # Index only full names, so people who merely share a given name never become candidates.
    # A name equal to the key is closest to all others in its block, so it is the representative.
    exact_name_id = F.min(F.when(F.col("is_whole"), F.col("name_id")))
    representative_id = F.coalesce(exact_name_id, F.min("name_id")).alias("match_id")
    index = _build_blocking_keys(names, full_name).groupBy("key").agg(representative_id)
    probes = _build_blocking_keys(
        names.withColumn("form", F.explode(_name_variants())), F.col("form")
    )
    # Force a sort-merge join: Spark assumes the index is no larger than names and may broadcast it.
    candidates = lookup(probes, index.hint("merge"), "key", "inner").where(
        "name_id != match_id"
    )

    pairs = lookup(
        candidates.select("name_id", "match_id").distinct(), names, "name_id", "inner"
    )
    pairs = lookup(pairs, names.toDF("match_id", "match"), "match_id", "inner")

    def score_variant(variant: Column) -> Column:
        is_full_name = variant == full_name
        similarity = _deletion_similarity(variant, F.col("match.letters"))
        return F.struct(
            F.when(is_full_name, similarity)
            .otherwise(similarity * ADDED_NAME_FACTOR)
            .alias("similarity"),
            F.when(is_full_name, "typing_slip")
            .otherwise("added_name")
            .alias("match_kind"),
        )

    best_score = F.array_max(F.transform(_name_variants(), score_variant))
    return pairs.select("account", "match", F.inline(F.array(best_score)))


def _deletion_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of two names' letters that remain after at most one deletion from each."""
    distance = F.levenshtein(left, right, _MAX_EDITS)
    length_diff = F.abs(F.length(left) - F.length(right))
    deletions = F.when(
        (distance == length_diff) & (length_diff <= 1), length_diff
    ).when((distance > 0) & (length_diff == 0), 2)
    return 1 - deletions / (F.length(left) + F.length(right))


def _name_variants() -> Column:
    """Return an account's full name, its prefixes of two or more words, and first plus last word."""
    full_name = F.col("account.letters")
    words = F.col("account.words")
    prefixes = F.transform(words, lambda _, i: _concat_words(F.slice(words, 1, i + 2)))
    first_and_last = F.concat(F.element_at(words, 1), F.element_at(words, -1))
    variants = F.array_distinct(F.array_append(prefixes, first_and_last))
    return F.when(F.size(words) > 2, variants).otherwise(F.array(full_name))


def _build_blocking_keys(names: DataFrame, name_col: Column) -> DataFrame:
    """Build each ``name_id``'s keys by hashing its city with the name and each one-letter deletion."""
    length = F.length(name_col)
    key = F.xxhash64("account.place", F.overlay(name_col, F.lit(""), "deleted", 1))
    deletions = names.withColumn("deleted", F.explode(F.sequence(F.lit(1), length + 1)))
    is_unmodified = F.col("deleted") > length
    return deletions.select(
        key.alias("key"), "name_id", is_unmodified.alias("is_whole")
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    ordered = matches.select(
        F.least("account", "match").alias("a"),
        F.greatest("account", "match").alias("b"),
        "match_kind",
        "similarity",
    )
    pairs = ordered.select(
        F.col("a.customer_id").alias("customer_a"),
        F.col("b.customer_id").alias("customer_b"),
        F.col("a.name").alias("name_a"),
        F.col("b.name").alias("name_b"),
        "a.city",
        "match_kind",
        "similarity",
    )
    return latest_by_key(pairs, ["customer_a", "customer_b"], ["similarity"])


def _concat_words(words: Column) -> Column:
    return F.array_join(words, "")
