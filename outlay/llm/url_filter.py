"""Filter pages by URL, using explicit site rules and association rules mined from labels.

FP-growth finds frequent itemsets of URL tokens in the labelled pages. Itemsets with enough support
and confidence for "blocked" become rules, which are matched to URLs through an inverted index.
Everything here runs inside Spark's JVM.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from outlay.llm.documents import select_and_cast, null_to_empty
from outlay.lookup import Lookup
from outlay.runtime import (
    materialise_with_count,
    materialise,
    materialise_with_metrics,
    union_by_name,
)

ALLOW, BLOCK = "allow", "block"

# Words common in the hostnames of gambling, adult, pharmacy spam and advertising sites.
SEED_WORDS = (
    "ads",
    "adserver",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_BLOCKED_LABEL = "label:blocked"


def url_host(url: Column | str) -> Column:
    """Extract the host (first ``://`` to ``/``, ``?`` or ``#``), A-Z lower-cased; empty if none."""
    return translate(
        regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def url_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``); empty if the URL has no ``://``."""
    return regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def url_tokens(url: Column | str) -> Column:
    """Extract distinct host, path and query tokens, such as ``host:shop``. Numbers become ``0``."""

    def tokenise(name: str, part: Column) -> Column:
        words = regexp_extract_all(
            regexp_replace(lower(part), "[0-9]+", "0"), lit(r"\p{L}+|0"), 0
        )
        return transform(words, lambda word: concat(lit(f"{name}:"), word))

    query = regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 3)
    parts = {"host": url_host(url), "path": url_path(url), "query": query}
    return array_distinct(
        concat(*(tokenise(name, part) for name, part in parts.items()))
    )


def label_by_seed_words(
    pages: DataFrame, words: Sequence[str] = SEED_WORDS
) -> DataFrame:
    """Generate weak labels for unlabelled URLs: ``blocked`` if a host token is a seed word."""
    seed_tokens = lit([f"host:{word}" for word in words]).cast("array<string>")
    urls = select_and_cast(pages, url="string")
    return urls.withColumn("blocked", arrays_overlap(url_tokens("url"), seed_tokens))


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds for association rule mining.

    A rule has at most ``rule_tokens`` tokens. The blocked URLs it matches must number at least
    ``min_count`` and make up at least ``min_support`` of all labelled URLs. At least
    ``min_confidence`` of the URLs it matches must be blocked.

    ``basket_tokens`` affects performance only, not the rules. FP-growth may visit all 2^n subsets
    of a URL's n frequent tokens, so URLs above this limit use a level-wise search instead.
    """

    min_support: float = 0.001
    min_count: int = 3
    min_confidence: float = 0.9
    rule_tokens: int = 3
    basket_tokens: int = 10


def _join_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose tokens are a subset of its ``url_tokens``.

    Each rule is indexed under its rarest token only, which limits the candidate rules per row.
    """
    probes = urls.withColumn("anchor", explode("url_tokens"))
    missing_tokens = array_except("tokens", "url_tokens")
    return Lookup(rules).attach(probes, ["anchor"]).filter(size(missing_tokens) == 0)


class _RuleMiner:
    """Mine frequent token itemsets from labelled URLs with FP-growth and a level-wise search.

    Together the two searches find every rule. A rule that matches a long blocked URL is found by
    the level-wise search. Any other has the same support and at least the same confidence among the
    short URLs, where FP-growth finds it.
    """

    def __init__(self, urls: DataFrame, least: float, config: RuleMiningConfig) -> None:
        self._least, self._mining = least, config
        tokens = urls.withColumn("token", explode(url_tokens("url")))
        token_counts = tokens.groupBy("token").agg(
            count_if("blocked").alias("support"), count("*").alias("urls")
        )
        self._frequent = Lookup(
            token_counts.filter(col("support") >= least).drop("support")
        )
        basket = sort_array(collect_list("token")).alias("url_tokens")
        baskets = (
            self._frequent.attach(tokens, ["token"])
            .groupBy("url", "blocked")
            .agg(basket)
        )
        self._is_short = size("url_tokens") <= config.basket_tokens
        self._is_long_blocked = ~self._is_short & col("blocked")
        self._baskets, self._counts = materialise_with_metrics(
            baskets.drop("url"),
            short=count_if(self._is_short),
            long_blocked=count_if(self._is_long_blocked),
        )

    def by_fp_growth(self) -> DataFrame:
        """Return the frequent itemsets that imply "blocked" among the short URLs."""
        label = array_compact(array(when(col("blocked"), _BLOCKED_LABEL)))
        items = concat("url_tokens", label).alias("items")
        # Subtract 0.5 so rounding cannot raise the minimum count; exact support is checked last.
        min_support = min((self._least - 0.5) / max(self._counts["short"], 1), 1.0)
        fp_growth = FPGrowth(
            minSupport=min_support, minConfidence=self._mining.min_confidence
        )
        rules = fp_growth.fit(
            self._baskets.filter(self._is_short).select(items)
        ).associationRules
        return self._frequent_among(
            rules.filter(col("consequent")[0] == _BLOCKED_LABEL)
            .filter(size("antecedent") <= self._mining.rule_tokens)
            .select(sort_array("antecedent").alias("tokens"))
        )

    def by_levels(self) -> Iterator[DataFrame]:
        """Yield the frequent itemsets in long blocked URLs by increasing size, as in Apriori.

        An itemset is extended only if it is not yet a rule and its last token excluded an allowed
        URL. Otherwise every extension has a subset that is at least as good a rule.
        """
        if not self._counts["long_blocked"]:
            return
        long_baskets = (
            self._baskets.filter(self._is_long_blocked).select("url_tokens").distinct()
        )
        token = explode("url_tokens")
        null_long = lit(None).cast("long")
        candidates = long_baskets.withColumn("token", token).select(
            array("token"), null_long
        )
        for _ in range(self._mining.rule_tokens):
            itemsets = self._frequent_among(
                candidates.toDF("tokens", "allowed_before").distinct()
            )
            yield itemsets
            extendable = itemsets.filter(
                (col("confidence") < self._mining.min_confidence)
                & ~col("allowed").eqNullSafe(col("allowed_before"))
            )
            candidates = (
                _join_matching_rules(long_baskets, extendable)
                .withColumn("token", token)
                .filter(col("token") > element_at("tokens", -1))
                .select(array_append("tokens", col("token")), "allowed")
            )

    def _frequent_among(self, candidates: DataFrame) -> DataFrame:
        """Count candidate itemsets over short and long URLs, and filter by minimum support."""
        exploded = candidates.withColumn("token", explode("tokens"))
        anchor = F.min(struct("urls", "token"))["token"].alias("anchor")
        indexed = (
            self._frequent.attach(exploded, ["token"])
            .groupBy(candidates.columns)
            .agg(anchor)
        )
        is_blocked = col("blocked")
        grouped_matches = _join_matching_rules(self._baskets, indexed).groupBy(
            indexed.columns
        )
        counts = grouped_matches.agg(
            count_if(is_blocked).alias("support"),
            count_if(~is_blocked).alias("allowed"),
            avg(is_blocked.cast("int")).alias("confidence"),
        )
        return materialise(counts.filter(col("support") >= self._least))


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules that are strict supersets of another rule, since they block no additional URLs."""
    pairs = _join_matching_rules(rules.select(col("tokens").alias("url_tokens")), rules)
    supersets = pairs.filter(size("tokens") < size("url_tokens"))
    return rules.join(
        supersets.select(col("url_tokens").alias("tokens")), "tokens", "left_anti"
    )


def mine_rules(
    labelled: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine all minimal blocking rules from ``url`` and ``blocked``, using every row and token.

    Returns each rule's sorted ``tokens``, its rarest token as ``anchor``, and its ``support`` and
    ``confidence``. URLs are deduplicated and count as blocked if any of their rows is. Rows with a
    null are ignored, and empty input returns no rules.
    """
    valid = select_and_cast(labelled, url="string", blocked="boolean").dropna()
    urls, num_urls = materialise_with_count(
        valid.groupBy("url").agg(F.max("blocked").alias("blocked"))
    )
    miner = _RuleMiner(
        urls, max(config.min_count, config.min_support * num_urls, 1), config
    )
    candidates = union_by_name(miner.by_fp_growth(), *miner.by_levels())
    rules = candidates.filter(col("confidence") >= config.min_confidence)
    return _drop_redundant_rules(
        rules.select("tokens", "anchor", "support", "confidence").distinct()
    )


def _join_site_rules(urls: DataFrame, site_rules: DataFrame) -> DataFrame:
    """Join URLs to site rules on their host or any parent domain, then filter by path prefix."""
    valid_rules = select_and_cast(
        site_rules, host="string", path="string", verdict="string"
    ).dropna()
    rules = Lookup(valid_rules.withColumnsRenamed({"host": "site", "path": "prefix"}))
    max_depth = rules.table.agg(F.max(size(split("site", r"\.")))).first()[0] or 1
    domains = [
        substring_index("host", ".", -depth) for depth in range(1, max_depth + 1)
    ]
    probes = urls.withColumn("site", explode(array_distinct(array(*domains))))
    return rules.attach(probes, ["site"]).filter(col("path").startswith(col("prefix")))


def classify_urls(
    pages: DataFrame, site_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Classify every page as allowed or blocked by its URL.

    A site rule (``host``, ``path``, ``verdict``) matches URLs on its host or any subdomain whose
    path starts with the rule's path. The longest rule takes precedence, and a block wins ties. If
    no site rule matches, the page is blocked when a rule from :func:`mine_rules` matches.

    Returns one row per input row: ``page_id``, ``host``, ``path``, the site ``rule`` or null,
    ``verdict``, and the highest-confidence ``mined_rule`` with its ``confidence``. A URL that is
    null, empty or missing ``://`` has an empty host and path and is allowed. URLs are never
    truncated. Null ids and duplicate rows are preserved, empty input returns no rows, and extra
    columns are ignored.
    """
    urls = materialise(
        select_and_cast(pages, page_id="long", url="string").withColumns(
            {
                "host": url_host("url"),
                "path": url_path("url"),
                "n": monotonically_increasing_id(),
            }
        )
    )
    site_rule = concat("site", "prefix")
    mined_rule = array_join("tokens", " ")
    site_priority = struct(length(site_rule), "verdict", site_rule.alias("rule"))
    mined_priority = struct("confidence", "support", mined_rule.alias("mined_rule"))
    tokenised = urls.withColumn("url_tokens", url_tokens("url"))
    combined = union_by_name(
        urls.select("n", struct("page_id", "host", "path").alias("page")),
        _join_site_rules(urls, site_rules).select("n", site_priority.alias("listed")),
        _join_matching_rules(tokenised, mined_rules).select(
            "n", mined_priority.alias("mined")
        ),
    )
    best = combined.groupBy("n").agg(
        *(F.max(name).alias(name) for name in combined.columns[1:])
    )
    mined_verdict = when(col("mined").isNull(), ALLOW).otherwise(BLOCK)
    verdict = coalesce("listed.verdict", mined_verdict).alias("verdict")
    return best.select(
        "page.*", "listed.rule", verdict, "mined.mined_rule", "mined.confidence"
    )
