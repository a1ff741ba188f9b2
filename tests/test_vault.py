"""Test that loan reasons encrypted with random keys decrypt to their original values."""

from tests.support.compare import assert_same_rows
from tests.support.odd_tables import caesar_shift
from tests.support.tables import read_rows
from tillbook.plans.protection import encrypt_with_random_keys


def test_encryption_round_trips_and_rerun_reuses_keys(spark, data_dir, warehouse):
    first_run_df = encrypt_with_random_keys(spark, data_dir, warehouse.root)
    keys = dict(first_run_df.select("file_id", "cipher_key").collect())
    assert set(keys.values()) <= set(range(1, 26))
    assert not keys or len(set(keys.values())) > 5

    expected = [
        {
            "file_id": loan["file_id"],
            "row_no": loan["row_no"],
            "cipher_key": keys[loan["file_id"]],
            "encrypted_reason": caesar_shift(
                loan["loan_reason"], keys[loan["file_id"]]
            ),
            "restored_reason": loan["loan_reason"],
        }
        for loan in read_rows(data_dir, "raw_loans")
    ]
    assert_same_rows(first_run_df, expected)
    assert_same_rows(
        encrypt_with_random_keys(spark, data_dir, warehouse.root), expected
    )
