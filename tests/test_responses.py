"""Tests for API response parsing. The bodies are synthetic, and most are deliberately malformed."""

from stridebook.plans.ingest.responses import activity_records, page_validation
from tests.support.compare import assert_same_rows
from tests.support.tables import at, page, read_rows, write_tables

MALFORMED_RESPONSES = [
    None,
    "",
    " ",
    "null",
    '"[]"',
    '{"id": 1}',
    '[{"id": 1}',
    '[{"id": 1}, {"id"',
    '[{"id": 1}] and more',
    '[{"id": 1}][{"id": 2}]',
    '[{"id": 1}]]',
    '[{"id": 1}], 5',
    '[{"id": 1},]',
    "[{'id': 1}]",
    '[{"id": 01}]',
    '[{"id": 1, "distance": NaN}]',
    '[{"id": 1, "name": "raw\nbreak"}]',
]


def test_body_must_be_exactly_one_json_array(spark, tmp_path):
    pages = [page(page_id, body) for page_id, body in enumerate(MALFORMED_RESPONSES)]
    data_dir = write_tables(
        tmp_path / "in", activity_pages=[*pages, *pages, page(99, "\n [ ] \t")]
    )
    expected = [
        (page_id, 1, "malformed", None, None)
        for page_id in range(len(MALFORMED_RESPONSES))
    ]

    validation_df = page_validation(spark, data_dir, output=str(tmp_path))
    assert_same_rows(validation_df, [*expected, (99, 1, "ok", 0, 0)])
    quarantined = [
        (row["page_id"], row["response_body"])
        for row in read_rows(tmp_path / "quarantine")
    ]
    assert_same_rows(quarantined, enumerate(MALFORMED_RESPONSES))
    assert activity_records(spark, data_dir).isEmpty()


def test_only_objects_with_an_integer_id_are_activities(spark, tmp_path):
    invalid_items = [
        None,
        7,
        '{"id": 7}',
        [{"id": 7}],
        {"id": "7"},
        {"id": 7.0},
        {"id": True},
        {"ID": 7},
    ]
    pages = [page(1, [*invalid_items, {"id": 2**63 - 1}]), page(2, "{}", status=401)]
    data_dir = write_tables(tmp_path / "in", activity_pages=pages * 2)

    records_df = activity_records(spark, data_dir, output=str(tmp_path))
    assert_same_rows(records_df.select("activity_id"), [(2**63 - 1,)])
    quarantined = [
        (row["reason"], row["place"]) for row in read_rows(tmp_path / "quarantine")
    ]
    expected = [("without_id", index) for index in range(len(invalid_items))]
    assert_same_rows(quarantined, [*expected, ("unauthorized", None)])


def test_fields_with_mismatched_types_are_null(spark, tmp_path):
    body = r"""[
        {"id": 1, "start_date": "2025-03-09T02:30:00Z", "start_date_local": "2025-03-09T02:30:00",
         "type": "Ride", "type": "Run ", "distance": 5e3, "moving_time": -3,
         "name": "\"é🏃\n"},
        {"id": 2, "start_date": "2025-03-09 02:30:00", "start_date_local": "2025-02-29T00:00:00",
         "type": 5, "distance": "5000", "moving_time": 1.0, "name": {"text": "x"}},
        {"id": 3, "start_date": "2025-03-09T02:30:00+01:00", "start_date_local": "2025-03-09",
         "distance": true, "map": {"type": "Run", "moving_time": 4}}
    ]"""
    start = at("2025-03-09 02:30")
    assert_same_rows(
        activity_records(spark, write_tables(tmp_path, activity_pages=[page(1, body)])),
        [
            (1, 1, start, start, "Run ", 5000.0, -3, '"é🏃\n'),
            (1, 2, *[None] * 6),
            (1, 3, *[None] * 6),
        ],
    )
