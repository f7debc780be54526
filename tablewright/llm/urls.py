"""URL allowlist and blocklist matching using a broadcast trie.

The trie is keyed by host labels from right to left, followed by path segments. A single traversal finds
every rule that matches a URL, so lookup cost does not depend on the number of rules.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.batches import broadcast_worker_state, with_batch_columns
from tablewright.llm.columns import passthrough_columns, named
from tablewright.operators.lineage import materialize
from tablewright.sources.tables import create_small_df

VERDICTS = ("allow", "block")
MAX_TRIE_BYTES = 4 << 20

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_USERINFO_AND_PORT = re.compile(r"(?s)\A.*@|\.?(:\d*)?\Z")

# (rule length, is block rule, host length, rule text), so that matches sort by precedence.
RuleMatch = tuple[int, bool, int, str]


def build_rule_table(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """Build a rules DataFrame from a small allowlist and blocklist."""
    rows = [
        (rule, verdict)
        for verdict, rules in zip(VERDICTS, (allow, block))
        for rule in rules
    ]
    return create_small_df(spark, rows, "rule string, verdict string")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    url: str = "url",
    default: str = "allow",
    bare_hosts: bool = False,
    keep: Sequence[str] | None = None,
    trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Add each URL's `host`, `path`, best matching `rule` and `verdict`.

    `rules` has a `rule`, such as `example.org/docs/`, and a `verdict`, `allow` or `block`. A rule matches its host and
    all subdomains by path prefix. The longest rule takes precedence; ties go to block rules, then to the
    longer host. If no rule matches, `rule` is null and the verdict is `default`. Null rules are ignored.

    The host is everything between `://` and the path, ASCII-lowercased. With `bare_hosts`, matching ignores
    userinfo, the port and a trailing dot. A URL that is null or lacks `://` has an empty host and path.

    Each trie is limited to roughly `trie_bytes` of rules. Larger rule sets take multiple passes, with the same result.
    """
    rules = rules.where("rule IS NOT NULL").select("rule", "verdict")
    is_invalid = ~F.col("verdict").isin(*VERDICTS).eqNullSafe(True)
    total_bytes, invalid_count = rules.agg(
        F.sum(F.octet_length("rule")), F.count_if(is_invalid)
    ).first()
    if invalid_count or default not in VERDICTS:
        raise ValueError(f"A verdict must be one of {VERDICTS}")

    host, path = (
        F.regexp_extract(F.coalesce(named(url), F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    classified_df = pages.select(
        *map(
            named, passthrough_columns(pages, keep, ["host", "path", "rule", "verdict"])
        ),
        F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()).alias("host"),
        path.alias("path"),
        F.lit(None).cast("string").alias("rule"),
        F.lit(default).alias("verdict"),
    )
    num_passes = math.ceil((total_bytes or 0) / trie_bytes)
    for pass_index in range(num_passes):
        pass_rules = rules.where(
            F.pmod(F.xxhash64("rule"), F.lit(num_passes)) == pass_index
        ).distinct()
        classified_df = _apply_rules(
            materialize(classified_df) if pass_index else classified_df,
            pass_rules.toArrow(),
            bare_hosts,
        )
    return classified_df


class RuleTrie(NamedTuple):
    """A trie of rules keyed by reversed host labels, then path segments. Nodes are integer ids, and the root is 0.

    A rule may end partway through a path segment, so `ends` indexes final segments by node, then length, then text.
    """

    edges: dict[tuple[int, str], int]
    ends: dict[int, dict[int, dict[str, RuleMatch]]]

    def matches(self, host: str, path: str) -> Iterator[RuleMatch]:
        segments, host_node = _split_path(path), 0
        for label in reversed(host.split(".")) if host else ():
            if (host_node := self.edges.get((host_node, label))) is None:
                return
            path_node = host_node
            for segment in segments:
                for length, rules_by_prefix in self.ends.get(path_node, {}).items():
                    if match := rules_by_prefix.get(segment[:length]):
                        yield match
                if (
                    not segment
                    or (path_node := self.edges.get((path_node, segment))) is None
                ):
                    break

    def add(self, rule: str, verdict: str) -> None:
        host, slash, path = rule.partition("/")
        host = host.encode().lower().decode()
        *parent_segments, last_segment = _split_path(slash + path)
        node = 0
        for edge_label in [*reversed(host.split(".")), *parent_segments]:
            node = self.edges.setdefault((node, edge_label), len(self.edges) + 1)
        rules_by_prefix = self.ends.setdefault(node, {}).setdefault(
            len(last_segment), {}
        )
        rules_by_prefix[last_segment] = max(
            rules_by_prefix.get(last_segment, ()),
            _make_rule_match(host + slash + path, verdict),
        )


def _split_path(path: str) -> list[str]:
    """Split a path into segments, keeping the leading slashes to distinguish them from host labels."""
    return [f"/{segment}" for segment in path.split("/")[1:]] or [""]


def _make_rule_match(rule: str, verdict: str) -> RuleMatch:
    return len(rule), verdict == "block", len(rule.partition("/")[0]), rule


def _apply_rules(
    classified_df: DataFrame, rules: pa.Table, bare_hosts: bool
) -> DataFrame:
    """Update `rule` and `verdict` wherever one of `rules` takes precedence over the current match."""
    trie = RuleTrie({}, {})
    for entry in rules.to_pylist():
        trie.add(**entry)
    get_trie = broadcast_worker_state(
        classified_df, tuple(trie), lambda fields: RuleTrie(*fields)
    )

    def classify_url(
        host: str, path: str, rule: str | None, verdict: str
    ) -> tuple[str | None, str]:
        matches = list(
            get_trie().matches(
                _USERINFO_AND_PORT.sub("", host) if bare_hosts else host, path
            )
        )
        if not matches:
            return rule, verdict
        _, is_blocked, _, rule = max(
            matches if rule is None else [*matches, _make_rule_match(rule, verdict)]
        )
        return rule, VERDICTS[is_blocked]

    def classify_batch(*columns: pa.Array) -> list:
        return list(
            zip(*map(classify_url, *(column.to_pylist() for column in columns)))
        )

    inputs = [F.col(name) for name in ("host", "path", "rule", "verdict")]
    return with_batch_columns(
        classified_df, inputs, classify_batch, "rule string, verdict string"
    )
