"""Check landing file parsing against a plain Python reference implementation."""

from collections import Counter, defaultdict

import pytest

from tests.support.compare import assert_same_rows
from tests.support.landed import data_files, day, parse_int64
from tests.support.tables import VALID_RECORDS
from tillbook.plans import churn, landing


def test_extraction_verdicts(spark, data_dir):
    expected = (
        {
            **file.show("file_path", "dataset"),
            "readable": not file.failure,
            "failure": file.failure,
            "records": None if file.failure else len(file.records),
        }
        for file in data_files(data_dir)
    )
    assert_same_rows(landing.extraction_verdicts(spark, data_dir), expected)


def test_header_check(spark, data_dir):
    expected = (
        {
            **file.show("file_path", "dataset"),
            "missing_fields": ",".join(
                sorted(set(VALID_RECORDS[file.dataset]) - set(file.names))
            ),
            "extra_fields": ",".join(
                sorted(set(file.names) - set(VALID_RECORDS[file.dataset]))
            ),
            "header_ok": set(file.names) == set(VALID_RECORDS[file.dataset]),
        }
        for file in data_files(data_dir)
        if file.records
    )
    assert_same_rows(landing.header_check(spark, data_dir), expected)


def test_column_type_check(spark, data_dir):
    expected = (
        {
            "file_path": file.file_path,
            "field": field,
            "declared_type": file.declared_type(field),
            "inferred_type": file.inferred_type(field),
            "null_values": sum(record.get(field) is None for record in file.records),
            "type_ok": file.declared_type(field) == file.inferred_type(field),
        }
        for file in data_files(data_dir)
        for field in VALID_RECORDS[file.dataset]
        if file.records and field in file.names
    )
    assert_same_rows(landing.column_type_check(spark, data_dir), expected)


@pytest.mark.parametrize("dataset", ["customer_profiles", "transactions", "loans"])
def test_extracted_records(spark, data_dir, dataset):
    def cast_field(record, field):
        return (
            parse_int64(record.get(field))
            if type(VALID_RECORDS[dataset][field]) is int
            else record.get(field)
        )

    expected = (
        {
            "file_path": file.file_path,
            "row_no": row_no,
            **file.show("drop_date", "drop_hour"),
            **{field: cast_field(record, field) for field in VALID_RECORDS[dataset]},
        }
        for file in data_files(data_dir)
        if file.dataset == dataset
        for row_no, record in enumerate(file.records, start=1)
    )
    assert_same_rows(getattr(landing, f"extract_{dataset}")(spark, data_dir), expected)


def test_top_cities_from_files(spark, data_dir):
    records_by_date = defaultdict(dict)
    for file in data_files(data_dir):
        if not file.failure:
            file_name = file.file_path.rpartition("/")[2]
            records_by_date[file.drop_date].setdefault(file_name, []).extend(
                file.records
            )

    expected = []
    for drop_date, records_by_file in records_by_date.items():
        if "transactions.json" not in records_by_file:
            continue
        transactions = records_by_file["transactions.json"]
        sender_dates = [
            (t.get("sender"), day(t.get("transaction_date"))) for t in transactions
        ]
        active_ids = {
            cid
            for cid, dt in sender_dates
            if cid and dt and (drop_date - dt).days <= 60
        }
        profiles = [
            p for p in records_by_file.get("customer_profiles.csv", []) if p.get("city")
        ]
        total = Counter(p["city"] for p in profiles)
        churned = Counter(
            p["city"] for p in profiles if p.get("customer_id") not in active_ids
        )
        top_cities = sorted(
            total, key=lambda city: (-churned[city] / total[city], city)
        )[:5]
        expected += [
            {
                "drop_date": drop_date,
                "city_rank": rank,
                "city": city,
                "churned_customers": churned[city],
                "total_customers": total[city],
                "churn_rate": churned[city] / total[city],
            }
            for rank, city in enumerate(top_cities, start=1)
        ]
    assert_same_rows(churn.churn_top_cities_from_files(spark, data_dir), expected)
