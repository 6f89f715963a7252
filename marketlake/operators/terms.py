"""Extract candidate team names from market titles for use as news search terms."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.text import contains_any, squeeze
from marketlake.operators.topk import top_k_per_group

# Title segments that are not team names, and substrings that identify a segment as a betting term.
STOP_TERMS = (
    "csgo",
    "cs2",
    "counter strike",
    "match",
    "map",
    "bo1",
    "bo3",
    "bo5",
    "winner",
    "win",
    "who wins",
    "will",
)
DROPPED_FRAGMENTS = ("yes", "no", "over", "under")

# Base query for every news search: the game, its news site and its major tournaments.
FIXED_SEARCH = '"Counter-Strike" OR CSGO OR CS2 OR "Counter Strike" OR HLTV OR ESL OR BLAST OR IEM OR PGL OR Major'

# The delimiter between team names in a title, and the characters not allowed in a term.
_SEPARATOR = r"(?i) vs?\.? | ?- ?"
_NON_TERM_CHARS = "[^0-9A-Za-zÁÉÍÓÚÜÑáéíóúüñ._']+"
# Two to 40 characters, not all digits, in at most five words.
_VALID_TERM_PATTERN = r"\A(?=.{2,40}\z)(?![0-9]+\z)[^ ]+(?: [^ ]+){0,4}\z"


@dataclass(frozen=True)
class TermRules:
    """Term extraction settings: exclusions, and per-list limits on output terms and input rows."""

    stop_terms: Sequence[str] = STOP_TERMS
    dropped_fragments: Sequence[str] = DROPPED_FRAGMENTS
    max_terms: int = 8
    max_rows: int = 50


SEARCH_RULES = TermRules()
HEADLINE_RULES = TermRules(max_terms=10)


def extract_terms(texts: Column, rules: TermRules = SEARCH_RULES) -> Column:
    """Extract the first ``rules.max_terms`` distinct terms from the ``texts`` array, in order, skipping nulls."""

    def is_valid_term(segment: Column) -> Column:
        lowered = F.lower(segment)
        is_excluded = lowered.isin(
            [term.lower() for term in rules.stop_terms]
        ) | contains_any(
            lowered, (fragment.lower() for fragment in rules.dropped_fragments)
        )
        return segment.rlike(_VALID_TERM_PATTERN) & ~is_excluded

    segments = F.flatten(
        F.transform(
            F.array_compact(texts), lambda text: F.split(squeeze(text), _SEPARATOR)
        )
    )
    cleaned = F.transform(
        segments,
        lambda segment: F.trim(F.regexp_replace(segment, _NON_TERM_CHARS, " ")),
    )
    return F.slice(
        F.array_distinct(F.filter(cleaned, is_valid_term)), 1, rules.max_terms
    )


def collect_terms_per_list(
    lists: DataFrame, rules: TermRules = SEARCH_RULES
) -> DataFrame:
    """Build a ``terms`` array per ``list_id`` from its first rows by ``pos``, reading title before question."""
    first_rows = top_k_per_group(lists, ["list_id"], rules.max_rows, ["pos"])
    sorted_rows = F.array_sort(
        F.collect_list(F.struct("pos", F.array("title", "question").alias("texts")))
    )
    texts = first_rows.groupBy("list_id").agg(
        F.flatten(sorted_rows["texts"]).alias("texts")
    )
    return texts.select("list_id", extract_terms(F.col("texts"), rules).alias("terms"))


def explode_team_terms(lists: DataFrame, rules: TermRules = SEARCH_RULES) -> DataFrame:
    """Return one row per list and term, ranked from 1 in order of appearance."""
    terms = collect_terms_per_list(lists, rules).select(
        "list_id", F.posexplode_outer("terms").alias("index", "term")
    )
    return terms.filter(F.col("term").isNotNull()).select(
        "list_id", (F.col("index") + 1).alias("rank"), "term"
    )


def build_news_search_queries(
    lists: DataFrame, rules: TermRules = SEARCH_RULES
) -> DataFrame:
    """Build a ``search_query`` per list by joining the base query and its terms with OR, quoting phrases."""
    quote = F.lit('"')
    search_terms = F.transform(
        "terms",
        lambda term: F.when(term.contains(" "), F.concat(quote, term, quote)).otherwise(
            term
        ),
    )
    query = F.concat_ws(" OR ", F.lit(FIXED_SEARCH), search_terms)
    return collect_terms_per_list(lists, rules).select(
        "list_id", query.alias("search_query")
    )
