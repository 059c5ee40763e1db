from barlake.llm.line_dedup import drop_common_lines, without_common_lines
from tests.builders import values
from tests.llm.corpus import documents, make_numbered_documents, add_conflicting_columns

COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def test_removes_common_lines_and_preserves_line_order(spark):
    texts = [
        "first\nMENU\n\nÉcole\nlast\n",
        " \tmenu\r\n\nécole\nMenu",
        "\x0bmenU\x0c",
        "twice\ntwice\ntwice\n\nÉCOLE\nmenu ",
        None,
        "",
    ]
    assert values(
        drop_common_lines(make_numbered_documents(spark, texts), min_documents=3),
        *COLUMNS,
    ) == [
        (0, "first\n\nÉcole\nlast\n", 6, 1),
        (1, "\nécole", 4, 2),
        (2, "", 1, 1),
        (3, texts[3], 6, 0),
        (4, "", 1, 0),
        (5, "", 1, 0),
    ]


def test_keeps_lines_shorter_than_min_length(spark):
    cleaned_df = drop_common_lines(
        make_numbered_documents(spark, ["é\nÉa", "é\nÉA"]), 2, min_length=2
    )
    assert values(cleaned_df, "text") == [("é",), ("é",)]


def test_rows_with_duplicate_ids_count_once_and_are_cleaned_independently(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (1, "b\nc\na"), (None, "c\nb")]
    assert values(drop_common_lines(documents(spark, rows), 2), *COLUMNS) == [
        (None, "", 2, 2),
        (1, "a", 2, 1),
        (1, "a", 2, 1),
        (1, "a", 3, 2),
    ]


def test_handles_very_long_text(spark):
    text = "\n".join("common" if i % 2 else str(i) for i in range(200_000))
    [row] = (
        drop_common_lines(make_numbered_documents(spark, [text, "common"]), 2)
        .filter("doc_id = 0")
        .collect()
    )
    assert (row.text, row.n_dropped) == (
        "\n".join(map(str, range(0, 200_000, 2))),
        100_000,
    )


def test_preserves_input_columns_with_conflicting_names(spark):
    docs = add_conflicting_columns(
        make_numbered_documents(spark, ["a\nb", "a"]),
        "position",
        "text_hash",
        "n_lines",
        "key",
    )
    cleaned_df = without_common_lines(docs, 2)
    assert cleaned_df.columns == docs.columns
    assert values(cleaned_df, "text", "n_lines", "text_hash") == [
        ("", "mine", "mine"),
        ("b", "mine", "mine"),
    ]
    assert values(drop_common_lines(docs, 2), "n_lines") == [(1,), (2,)]


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(make_numbered_documents(spark, [])).collect() == []
