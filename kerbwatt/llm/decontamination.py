"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

Texts are tokenised into words and numbers, ignoring case and punctuation. A text's *template* replaces numbers,
units and names with typed placeholders. Sliding windows (n-grams) of the templates are joined on their hash, and
a match counts if it fills the item's slots consistently. Implemented entirely in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.llm.frames import (
    KEY,
    IntermediateTables,
    to_keyed_docs,
    restore_doc_columns,
    materialize_result,
)
from kerbwatt.operators.relational import add_columns, aggregate_by

TOKEN = r"[\p{L}\p{M}]++|\p{N}++(?:[.,]\p{N}++)*+"
# Any capitalised word may be a name, even at the start of a sentence.
NAME = r"^\p{Lu}\p{M}*\p{Ll}"

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()

# Units of length, mass, volume, time, speed, money and proportion.
UNITS = """
    mm cm m km millimeters centimeters meter meters metre metres kilometer kilometers kilometre kilometres
    inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonnes oz ounce ounces lb lbs pound pounds
    ml milliliters liter liters litre litres cup cups gallon gallons
    seconds minute minutes hour hours day days week weeks month months year years
    mph kph cent cents dollar dollars euro euros yen usd eur percent degree degrees
""".split()

# Broadcast threshold for benchmark windows (about 100 MB). Larger benchmarks use a shuffle join.
MAX_BROADCAST_WINDOWS = 500_000


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Add a ``contaminated`` flag and a sorted ``leaks`` array of the items matched by ``find_leaks``.

    Null or empty texts are never flagged, and an empty benchmark flags nothing. Duplicate rows get the
    same result.
    """
    leak = "struct(item_id, coverage, reparameterised)"
    doc_leaks = aggregate_by(
        find_leaks(docs, benchmark, **options),
        KEY,
        leaks=f"sort_array(collect_list({leak}))",
    )
    joined = to_keyed_docs(docs).join(
        materialize_result(doc_leaks, "leaks"), KEY, "left"
    )
    return restore_doc_columns(
        joined, docs, contaminated="leaks IS NOT NULL", leaks="coalesce(leaks, array())"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the documents that ``mark_contaminated`` would flag and return the rest unchanged."""
    return restore_doc_columns(
        to_keyed_docs(docs).join(find_leaks(docs, benchmark, **options), KEY, "anti"),
        docs,
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_covered: int = 13,
    min_item_tokens: int = 5,
    min_consistency: float = 0.8,
) -> DataFrame:
    """Return one row per document ``KEY`` and benchmark item (``item_id``, ``text``) found in that document.

    Matching windows must cover ``min_covered`` of the item's tokens, or all of a shorter item; ``coverage`` is the
    fraction covered. Items shorter than ``min_item_tokens``, including null ones, are skipped as too generic.

    An occurrence counts only if its windows map the item's slot values to the document's nearly one-to-one:
    "Tom" in the item cannot map to both "Ann" and "Eve". Consistency is the smaller of the two sides' distinct
    value counts, divided by the number of distinct pairs. A leak is ``reparameterised`` if every occurrence
    changes at least one slot value.
    """
    with IntermediateTables(docs.sparkSession) as tables:
        index = tables.keep(
            _item_windows(benchmark, window, min_item_tokens), "windows"
        )
        num_windows, widths = index.selectExpr("count(*)", "collect_set(width)").first()
        doc_windows = _document_windows(to_keyed_docs(docs), widths or [window])
        matches = doc_windows.join(
            F.broadcast(index) if num_windows <= MAX_BROADCAST_WINDOWS else index,
            "window_hash",
        )
        occurrences = aggregate_by(
            matches,
            [*KEY, "item_id", "item", "item_tokens", "at - item_at AS shift"],
            covered="array_distinct(flatten(collect_set(sequence(item_at, item_at + width - 1))))",
            bound="filter(array_distinct(flatten(collect_set(arrays_zip(slots, found)))), b -> b.slots IS NOT NULL)",
        )
        min_distinct_count = "least(size(array_distinct(bound.slots)), size(array_distinct(bound.found)))"
        leaks = aggregate_by(
            occurrences.filter(
                f"{min_distinct_count} >= {min_consistency} * size(bound)"
            ),
            [*KEY, "item_id", "item", "item_tokens"],
            covered="size(array_distinct(flatten(collect_set(covered))))",
            reparameterised="every(exists(bound, b -> b.slots != b.found))",
        ).filter(f"covered >= least({min_covered}, item_tokens)")
        leaks = leaks.selectExpr(
            *KEY, "item_id", "covered / item_tokens AS coverage", "reparameterised"
        )
        return materialize_result(leaks, "leaks")


def _canonicalize(rows: DataFrame, *keep: str) -> DataFrame:
    """Hash each text's tokens into ``words`` and derive a ``template`` with slot values replaced by placeholders."""

    def is_in(words: list[str]) -> str:
        return f"word IN ({', '.join(f'xxhash64({word.upper()!r})' for word in words)})"

    template_token = f"""CASE
        WHEN {is_in(NUMBER_WORDS)} THEN xxhash64('<number>')
        WHEN {is_in(UNITS)} THEN xxhash64('<unit>')
        WHEN token >= 'a' AND token < '{{' THEN word
        WHEN token RLIKE r'{NAME}' THEN xxhash64('<name>')
        WHEN token RLIKE r'^\\p{{N}}' THEN xxhash64('<number>')
        ELSE word END"""
    rows = rows.selectExpr(
        *keep, f"regexp_extract_all(coalesce(text, ''), r'{TOKEN}', 0) AS tokens"
    )
    # Normalise to upper case, which also maps both a sharp s and "ss" to "SS".
    rows = add_columns(rows, words="transform(tokens, token -> xxhash64(upper(token)))")
    return rows.selectExpr(
        *keep,
        "words",
        f"zip_with(tokens, words, (token, word) -> {template_token}) AS template",
    )


def _explode_windows(rows: DataFrame, forms: list[str], widths: str) -> DataFrame:
    """Explode each text into sliding windows, with one row per ``form``, ``width`` and start offset ``at``."""
    rows = add_columns(
        add_columns(rows, form=f"explode(array({', '.join(forms)}))"),
        width=f"explode(array({widths}))",
    )
    rows = add_columns(
        rows,
        at="explode(if(size(form) >= width, sequence(0, size(form) - width), array()))",
    )
    return add_columns(
        rows,
        window_hash="xxhash64(slice(form, at + 1, width))",
        found="slice(words, at + 1, width)",
    )


def _document_windows(keyed_docs: DataFrame, widths: list[int]) -> DataFrame:
    """Build windows over both the template and the plain words, since a change of case affects name detection."""
    windows = _explode_windows(
        _canonicalize(keyed_docs, *KEY),
        ["template", "words"],
        ", ".join(map(str, widths)),
    )
    return windows.select(*KEY, "at", "window_hash", "found")


def _item_windows(benchmark: DataFrame, window: int, min_item_tokens: int) -> DataFrame:
    """Build the benchmark items' windows. ``slots`` holds each window's slot values, with null for literal words."""
    items = benchmark.selectExpr(
        "item_id", "string(text) AS text", "xxhash64(text) AS item"
    )
    items = add_columns(
        _canonicalize(items, "item_id", "item"), item_tokens="size(words)"
    )
    # An all-uppercase or all-lowercase copy has no detectable names, but its numbers may still differ.
    template_with_names = "zip_with(template, words, (shape, word) -> if(shape = xxhash64('<name>'), word, shape))"
    eligible_items = items.filter(f"item_tokens >= {min_item_tokens}")
    windows = _explode_windows(
        eligible_items,
        ["template", template_with_names, "words"],
        f"least({window}, item_tokens)",
    )
    windows = add_columns(
        windows,
        slots="zip_with(found, slice(form, at + 1, width), (word, shape) -> nullif(word, shape))",
    )
    # Drop windows that are over two-thirds placeholders, as they would match any table or list of names.
    informative_windows = windows.filter("3 * size(array_compact(slots)) <= 2 * width")
    columns = (
        "window_hash",
        "item_id",
        "item",
        "item_tokens",
        "at AS item_at",
        "width",
        "slots",
    )
    return informative_windows.selectExpr(*columns).distinct()
