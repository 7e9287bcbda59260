"""Tests for paragraph deduplication, checked against pairwise line comparison and on passages that span line breaks."""

from itertools import product

import pyarrow as pa
from hypothesis import given, settings, strategies

from kerbwatt.llm.paragraph_dedup import _compute_minimizers, remove_repeated_paragraphs
from kerbwatt.llm.shingles import HashedWords
from kerbwatt.sources.store import TableStore
from tests.llm.corpus import (
    components,
    documents,
    replace_random_words,
    assert_preserved_and_collect,
    edge_case_documents,
    edge_case_rows,
    random_words,
    text,
)
from tests.support import collect_sorted


def deduplicate_texts(spark, texts, **options):
    result_df = remove_repeated_paragraphs(documents(spark, texts), **options)
    return [
        kept_text for _, kept_text in collect_sorted(result_df, "doc_id", "kept_text")
    ]


def wrap_words(words, width):
    return "\n".join(
        " ".join(words[start : start + width]) for start in range(0, len(words), width)
    )


def landmarks(texts, length, window):
    row_indices, positions, hashes = _compute_minimizers(
        HashedWords(pa.array(map(" ".join, texts), pa.string())), length, window
    )
    return list(zip(row_indices.tolist(), positions.tolist(), hashes.tolist()))


@settings(max_examples=200, deadline=None, database=None)
@given(
    strategies.lists(strategies.text("abc", max_size=40)),
    strategies.integers(1, 12),
    strategies.integers(1, 6),
)
def test_batch_minimizers_match_per_window_minimizers(texts, length, window):
    span, expected = length + window - 1, set()
    for row_index, words in enumerate(texts):
        for start in range(len(words) - span + 1):
            [(_, offset, hash_value)] = landmarks(
                [words[start : start + span]], length, window
            )
            expected.add(
                (
                    row_index,
                    sum(map(len, texts[:row_index])) + start + offset,
                    hash_value,
                )
            )
    assert landmarks(texts, length, window) == sorted(expected)


def test_minimizer_density_is_about_one_in_nine_words():
    assert (
        20_000 / 11
        < len(landmarks([random_words("long", 20_000)], 40, 11))
        < 20_000 / 8.5
    )


def test_keeps_first_of_near_duplicate_lines(spark):
    lines = [
        replace_random_words(random_words(seed % 12, 80), seed, 1 + seed % 4)
        for seed in range(120)
    ]
    component_ids = components(lines)
    assert 20 < len(set(component_ids)) < 100
    expected_lines = [
        line if component_ids[n] == n else "" for n, line in enumerate(lines)
    ]

    def group_into_documents(input_lines):
        return [
            "\nA short line that all share.\n".join(input_lines[start : start + 3])
            for start in range(0, len(input_lines), 3)
        ]

    # No passage reaches 1000 words, so only whole lines are compared.
    assert deduplicate_texts(
        spark, group_into_documents(lines), sure_words=1000
    ) == group_into_documents(expected_lines)


def test_detects_duplicate_passage_within_a_line_and_across_short_lines(spark):
    passage = random_words("passage", 51)
    quote = text("quote", 39)
    wrapped_passage = "\n".join(
        " ".join(passage[start : start + 7]) for start in range(0, 51, 7)
    )
    contexts = [
        (text(f"before {n}", 30 + n), text(f"after {n}", 90)) for n in range(40)
    ]
    texts = [
        f"{prefix} {wrapped_passage if n % 2 else ' '.join(passage)} {suffix}"
        for n, (prefix, suffix) in enumerate(contexts)
    ]
    clean_texts = [f"{text(n, 70)} {quote} {text(-n - 100, 70)}" for n in range(1, 9)]
    actual = deduplicate_texts(spark, [*texts, texts[0], *clean_texts])

    assert actual[0] == texts[0] and actual[41:] == clean_texts
    assert len(actual[40].split()) == 0
    for (prefix, suffix), kept_text in zip(contexts[1:], actual[1:]):
        assert kept_text.startswith(prefix) and kept_text.endswith(suffix)
        assert len(kept_text[len(prefix) : -len(suffix)].split()) <= 11


def test_removes_duplicate_paragraph_within_a_document(spark):
    line = text("line", 45)
    assert deduplicate_texts(spark, [f"{line}\nbetween\n{line} again"]) == [
        f"{line}\nbetween\n"
    ]


def test_keeps_first_of_consecutive_duplicates(spark):
    cases = list(product((25, 45, 50, 60, 200), (3, 10), (5, 10_000), (0, 70)))
    cases += product((1, 3, 12), (300,), (5, 10_000), (0, 70))
    texts, expected = [], []
    for n, (length, num_copies, width, context_length) in enumerate(cases):
        prefix = random_words(f"before {n}", context_length)
        passage = random_words(n, length)
        suffix = random_words(f"after {n}", context_length)
        texts.append(wrap_words(prefix + passage * num_copies + suffix, width))
        expected.append((prefix + passage, suffix))

    for case, (head, tail), kept_words in zip(
        cases, expected, map(str.split, deduplicate_texts(spark, texts))
    ):
        assert kept_words == head + tail, case


def test_removes_entire_duplicate_passage(spark):
    cases = []
    for n, copy_index in product(range(30), range(4)):
        short_context = random_words(f"before {n} {copy_index}", n % 3 * 6)
        long_context = random_words(f"after {n} {copy_index}", 90)
        prefix, suffix = (
            (long_context, short_context) if n % 2 else (short_context, long_context)
        )
        # The third copy extends the passage, so the duplicate span in the fourth is longer than the original.
        extension = random_words(f"sequel {n}", 1 + n % 7) if copy_index >= 2 else []
        cases.append(
            (
                copy_index,
                prefix,
                random_words(f"passage {n}", 50 + n),
                extension,
                suffix,
            )
        )
    actual = deduplicate_texts(spark, [" ".join(sum(parts, [])) for _, *parts in cases])

    for (copy_index, prefix, passage, extension, suffix), kept_text in zip(
        cases, actual
    ):
        # A span that overlaps the new extension by a few words is still a near-duplicate, so those words are removed too.
        allowed_remainders = {
            0: [passage],
            2: [extension[start:] for start in range(len(extension) + 1)],
        }.get(copy_index, [[]])
        assert kept_text.split() in [
            prefix + remainder + suffix for remainder in allowed_remainders
        ]


def test_deduplicates_short_paragraphs(spark):
    paragraphs = [random_words(f"paragraph {n}", 30) for n in range(30)]
    verse = random_words("verse", 36)
    two_lines = wrap_words(random_words("two lines", 45), 25)
    originals = ["\n".join(map(" ".join, paragraphs)), two_lines, wrap_words(verse, 3)]
    duplicates = [
        "\n".join(" ".join([*words[:-1], "changed"]) for words in paragraphs),
        two_lines,
        wrap_words(verse, 4),
    ]

    def add_context(seed, line):
        return f"{text(f'above {seed}', 60)}\n{line}\n{text(f'below {seed}', 12)}"

    lengths = (7, 20, 39)
    originals += [add_context(n, text(f"line {n}", n)) for n in lengths]
    duplicates += [add_context(-n, text(f"line {n}", n)) for n in lengths]
    expected = [
        *originals,
        "\n" * 29,
        "\n",
        "",
        *(add_context(-n, "") for n in lengths),
    ]
    assert deduplicate_texts(spark, originals + duplicates) == expected


def test_deletes_band_key_tables_as_soon_as_they_are_consumed(spark, monkeypatch):
    band_tables = []
    band_rows_on_disk = {}
    original_replace = TableStore.replace

    def spy_replace(store, name, df):
        for column in {"buckets", "shingles"}.intersection(df.columns):
            band_rows_on_disk.setdefault(
                column, sum(count for path, count in band_tables if path.exists())
            )
        written_df = original_replace(store, name, df)
        if "bands" in df.columns:
            band_tables.append((store.location(name), written_df.count()))
        return written_df

    monkeypatch.setattr(TableStore, "replace", spy_replace)
    lines = [text(n, 30) for n in range(20)]
    assert (
        deduplicate_texts(spark, lines + [f"{line} again" for line in lines])
        == lines + [""] * 20
    )
    assert band_rows_on_disk == {"buckets": 40, "shingles": 0}


def test_handles_edge_cases(spark):
    actual = assert_preserved_and_collect(
        remove_repeated_paragraphs(edge_case_documents(spark)),
        "kept_text",
        "n_repeated",
    )
    assert [kept_text for kept_text, _ in actual] == [
        "" if row[0] == 8 else row[1] for row in edge_case_rows()
    ]
    assert [
        row[0] for row, (_, n_repeated) in zip(edge_case_rows(), actual) if n_repeated
    ] == [5, 5, 7, 8]


def test_handles_empty_input(spark):
    assert remove_repeated_paragraphs(edge_case_documents(spark, [])).collect() == []
