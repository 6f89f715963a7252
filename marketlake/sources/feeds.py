"""Parse RSS documents into ordered news items.

Spark's XML reader is too lenient on some inputs and misparses others, so it only handles simple documents, which
covers most feeds. All others fall back to a strict parser that never fetches external entities.
"""

import sys
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.text import strip

# Pickle this module's parser by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RSS_SCHEMA = "channel struct<item: array<struct<title: array<string>, link: array<string>, pubDate: array<string>>>>"
_ITEMS_SCHEMA = "array<struct<title: string, url: string, published: string>>"
# Maps each item column to its source RSS element.
_ITEM_FIELDS = {"title": "title", "url": "link", "published": "pubDate"}

# A simple document has one channel, whose items contain only known text elements without attributes.
_TEXT_PATTERN = r"(?:<!\[CDATA\[(?>.*?\]\]>)|(?:[^<&\]]++|\](?!\]>)|&(?:amp|lt|gt|quot|apos|#39|#x27);)*+)"
_LEAF_ELEMENT_PATTERN = (
    r"<(?<{tag}>title|link|pubDate|description|guid|category|author|language|\k<prefix>:[a-z]++)"
    rf"(?:/>|>{_TEXT_PATTERN}</\k<{{tag}}>>)\s*+"
)
_SIMPLE_RSS_PATTERN = (
    r"(?s)\A(?=[^\x00-\x08\x0b\x0c\x0e-\x1f￾￿]*+\z)"
    r"""(?:<\?xml version="1\.0"(?: encoding="(?i:utf-8)")?\?>)?\s*+"""
    r"""<rss(?: version="[0-9.]*+")?(?: xmlns:(?<prefix>[a-w][a-z]*+)="[\w:/.-]++")?>\s*+"""
    rf"<channel>\s*+(?:{_LEAF_ELEMENT_PATTERN.format(tag='own')}|<item>\s*+(?:{_LEAF_ELEMENT_PATTERN.format(tag='inner')})++</item>\s*+)*+"
    r"</channel>\s*+</rss>\s*+\z"
)


def _read_strictly(documents: pa.Array) -> pa.Array:
    def parse_items(document: str | None) -> list[dict] | None:
        if document is None:
            return None
        try:
            item_elements = ElementTree.fromstring(document).iterfind("channel/item")
        except (ElementTree.ParseError, ValueError):
            return []
        return [
            {name: item.findtext(tag) for name, tag in _ITEM_FIELDS.items()}
            for item in item_elements
        ]

    return pa.array(
        map(parse_items, documents.to_pylist()),
        pa.list_(pa.struct(dict.fromkeys(_ITEM_FIELDS, pa.string()))),
    )


def _extract_item_fields(item: Column) -> Column:
    return F.struct(
        *(F.get(item[tag], 0).alias(name) for name, tag in _ITEM_FIELDS.items())
    )


def items_of(xml: Column, limit: int | None = None) -> Column:
    """Parse an RSS document into an ordered array of structs with ``pos``, ``title``, ``url`` and ``published``.

    Text is decoded and stripped, and missing elements become empty strings. A malformed document yields no items.
    If ``limit`` is set, only the first ``max(1, limit)`` items are returned.
    """
    fallback_items = F.arrow_udf(_read_strictly, _ITEMS_SCHEMA)(
        F.when(~xml.rlike(_SIMPLE_RSS_PATTERN), xml)
    )
    items = F.coalesce(
        fallback_items,
        F.transform(
            F.from_xml(xml, _RSS_SCHEMA)["channel"]["item"], _extract_item_fields
        ),
        F.array(),
    )
    if limit is not None:
        items = F.slice(items, 1, max(1, limit))
    return F.transform(
        items,
        lambda item, pos: F.struct(
            pos.alias("pos"),
            *(
                F.coalesce(strip(item[name]), F.lit("")).alias(name)
                for name in _ITEM_FIELDS
            ),
        ),
    )


def explode_feed_items(feeds: DataFrame, limit: int | None = None) -> DataFrame:
    """Explode each feed into one row per item, replacing ``xml`` with the columns from :func:`items_of`."""
    passthrough_columns = [name for name in feeds.columns if name != "xml"]
    return feeds.select(*passthrough_columns, F.inline(items_of(F.col("xml"), limit)))
