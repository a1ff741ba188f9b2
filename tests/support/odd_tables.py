"""Small tables covering edge cases. All data is synthetic, including the corrupted text."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from string import ascii_lowercase, ascii_uppercase

from tests.support.tables import VALID_RECORDS
from tillbook.datasets import (
    COMPLAINT_CATEGORIES,
    CUSTOMER_TIERS,
    LOAN_TYPES,
    PRODUCT_TYPES,
)

_AS_OF = date(2025, 6, 30)
_CUSTOMERS = [f"CUST{number:06d}" for number in (*range(60), 100, 999999)]
# Simulate key skew: one account has about a third of all rows.
_IDS = _CUSTOMERS + ["CUST000001"] * 30
_DAYS = [
    *(
        str(_AS_OF - timedelta(days))
        for days in (-40, -1, 0, 1, 7, 8, 30, 31, 37, 38, 60, 61)
    ),
    *(
        str(_AS_OF - timedelta(days))
        for days in (90, 91, 92, 120, 121, 181, 182, 272, 365, 366)
    ),
    *("2025-1-5", "2024-2-29", "2024-03-31", "2024-01-01", "2023-12-31", "2023-10-02"),
    *(
        "2023-10-01",
        "2024-06-29",
        "2024-06-30",
        "2019-06-30",
        "1900-01-01",
        "0001-01-01",
    ),
]
_CITIES = [
    None,
    "",
    "Ayr",
    "ayr",
    "Ayr ",
    "Sète",
    "Se\u0300te",
    "Unknown",
    "\uff21",
    "🙂",
    *"XYZ",
]
_REASONS = [
    *(
        None,
        "",
        " ",
        "a",
        "I need the loan",
        "the  roof, the ROOF and\tthe van\nwe need",
    ),
    *(
        "Hello, World 9",
        'say "buy|pay" \\',
        "café naïve قرض 🙂",
        "jolly cheer",
        "don't - 2025",
    ),
    *("\N{KELVIN SIGN}eep the van", "the loan " * 400),
]
_WORDS = "a i the the need loan roof van we jolly cheer don't - 2025 Hello café keep zebra".split()

_VALID_VALUES = {
    "customer_id": _IDS,
    "sender": _IDS,
    "receiver": _IDS,
    "name": [None, "", ' Doe, "J" ', "Zoë"],
    "gender": ["Male", "Female"],
    "age": [18, 29, 30, 39, 40, 49, 50, 59, 60, 80],
    "city": _CITIES,
    "product_type": PRODUCT_TYPES,
    "customer_tier": CUSTOMER_TIERS,
    "ticket_id": ["TICKET000001", "TICKET000002"],
    "complaint_category": COMPLAINT_CATEGORIES[:3],
    "severity": [0, 4, 5, 10],
    "bill_id": ["BILL0000001", "BILL0000002"],
    "month": [
        "2024-11",
        "2024-12",
        "2025-1",
        "2025-01",
        "2025-02",
        "2025-04",
        "2025-6",
    ],
    "amount_due": [0.0, -0.0, 10.1, 99.99, 2.5e9],
    "amount_paid": [0.0, 10.1, 120.0],
    "transaction_amount": [0, 1, 250, 3_000_000_000, 2**53 + 1],
    "amount_utilized": [0, 1000, 3_000_000_000],
    "loan_type": LOAN_TYPES[:3],
    "loan_reason": _REASONS,
}
_INVALID_IDS = [
    "",
    "CUST000001\n",
    " CUST000001",
    "cust000100",
    "CUST0000011",
    "CUST١٢٣٤٥٦",
]
_INVALID_DAYS = [
    *(
        "",
        "2025-02-30",
        "0000-01-01",
        "25-01-05",
        "02025-01-05",
        "2025-01",
        "2025-13-01",
        "NaN",
    ),
    *(
        "2025-06-30 ",
        " 2025-6-30",
        "2025-06-3 ",
        "2025-06-3T",
        "2025-06-30\n",
        "+2025-6-30",
    ),
    *(
        "2025-06-30 08:15:00",
        "2025-006-30",
        "2025/06/30",
        "２０２５-06-30",
        "2025-6-3 1",
    ),
]
_INVALID_VALUES = {
    "customer_id": _INVALID_IDS,
    "sender": _INVALID_IDS,
    "receiver": _INVALID_IDS,
    "age": [17, 81, -1],
    "severity": [-1, 11],
    "month": ["", "2025-13", "2025-03-01", "2025", "0000-01", "2025-3 "],
    "amount_due": [-0.01, -3.0, float("nan"), -12345678.9],
    "amount_paid": [float("nan"), -0.0005, -1e15],
    "transaction_amount": [-1, -(2**63)],
    "amount_utilized": [-1],
}


def build_tables():
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(7)
    rows_per_file = {
        "customer_profiles": 8,
        "transactions": 16,
        "credit_cards_billing": 16,
    }
    raw_tables = {
        f"raw_{name}": _deliveries(rng, name, rows_per_file.get(name, 8))
        for name in VALID_RECORDS
    }
    raw_tables["raw_customer_profiles"] = [
        row
        for row in raw_tables["raw_customer_profiles"]
        if row["customer_id"] not in _CUSTOMERS[50:55]
    ]
    # Leave one drop date with profiles but no transactions.
    raw_tables["raw_transactions"] = [
        row for row in raw_tables["raw_transactions"] if row["drop_date"].day != 26
    ]
    files = _build_landed_files()
    return {
        **raw_tables,
        "incoming_files": files,
        "folder_status": _build_folder_status(rng, files),
        "archived_loans": _build_archived_loans(rng),
        "english_words": [{"word": word} for word in (*_WORDS, "", "the loan")],
    }


def caesar_shift(text, key):
    """Apply a Caesar cipher to the ASCII letters in `text`, in pure Python."""
    key %= 26
    shifted = "".join(
        alphabet[key:] + alphabet[:key]
        for alphabet in (ascii_lowercase, ascii_uppercase)
    )
    return text and text.translate(
        str.maketrans(ascii_lowercase + ascii_uppercase, shifted)
    )


def _deliveries(rng, dataset, rows_per_file):
    rows = []
    for file_id in range(1, 37):
        delivery_metadata = {
            "drop_date": date(2025, 6, rng.randint(25, 30)),
            "drop_hour": rng.choice(["00", "05", "23"]),
        }
        for row_no in range(1, rng.randint(1, 2 * rows_per_file) + 1):
            if row_no == 1 or rng.random() > 0.1:
                record = {
                    column: _random_value(rng, column, file_id % 3 == 0)
                    for column in VALID_RECORDS[dataset]
                }
            rows.append(
                {"file_id": file_id, "row_no": row_no, **delivery_metadata, **record}
            )
    rng.shuffle(rows)
    return rows


def _random_value(rng, column, allow_invalid):
    if allow_invalid and rng.random() < 0.25:
        return rng.choice(
            [
                None,
                *_INVALID_VALUES.get(
                    column, _INVALID_DAYS if "date" in column else ["", "gold"]
                ),
            ]
        )
    return rng.choice(_VALID_VALUES.get(column, _DAYS))


def _build_archived_loans(rng):
    rows = []
    for file_id, key in enumerate(
        [0, 1, 7, 13, 25, 26, 30, -3, -(2**31), 2**31 - 1] * 2
    ):
        for row_no, reason in enumerate(
            rng.sample(_REASONS, rng.randint(1, 9)), start=1
        ):
            rows.append(
                {
                    "file_id": file_id,
                    "row_no": row_no,
                    "customer_id": rng.choice([None, *_CUSTOMERS]),
                    "loan_reason": caesar_shift(reason, key),
                    "cipher_key": key if rng.random() < 0.3 else None,
                }
            )
    return rows


def to_delimited_text(records, delimiter=",", line_terminator="\n"):
    """Serialize records as delimited text with a header row and no quoting."""
    lines = [records[0].keys(), *(record.values() for record in records)]
    return "".join(delimiter.join(map(str, line)) + line_terminator for line in lines)


def _file_variants(dataset):
    """Return (extension, content) pairs for valid and invalid variants of a dataset's file."""
    record = VALID_RECORDS[dataset]
    first_col, *_, last_col = record
    numeric_col = next(
        column for column, value in record.items() if not isinstance(value, str)
    )
    valid_csv = to_delimited_text([record, record])
    header, line, _ = valid_csv.splitlines()
    delimited_texts = [
        valid_csv,
        "\ufeff\n\r\n" + to_delimited_text([record], "\t", "\r\n\r\n"),
        to_delimited_text([dict(reversed(record.items()))], ";").rstrip(),
        to_delimited_text(
            [{f'"{column}"': f'"{value}"' for column, value in record.items()}], "|"
        ),
        to_delimited_text(
            [
                record,
                {**record, last_col: '"a,b\r\n\n""c"" \\"'},
                {**record, last_col: 'x"y\rz'},
            ]
        ),
        *(
            to_delimited_text([record, {**record, numeric_col: n}])
            for n in ("", -1, 12.5, "+5", "1e3", 2**63)
        ),
        to_delimited_text([{**record, numeric_col: "007"}]),
        to_delimited_text([{**record, first_col: "12"}]),
        to_delimited_text([{**record, "Note": "", " z": "x"}]),
        to_delimited_text(
            [{column: record[column] for column in record if column != first_col}]
        ),
        *(
            valid_csv + suffix
            for suffix in (line + ",\n", 'x,"cut off', line.rpartition(",")[0], " \n")
        ),
        *(
            header,
            f"{header},{first_col}\n",
            "a;b|c\n1\n",
            "single\n1\n",
            "",
            " \r\n\t",
            "\ufeff",
        ),
    ]
    json_texts = [
        json.dumps([record, record], indent=4),
        json.dumps([{**record, numeric_col: str(record[numeric_col])}]),
        json.dumps(
            [
                record,
                {},
                {**record, last_col: ""},
                {**record, first_col: True, "more": None},
            ]
        ),
        json.dumps([{**record, numeric_col: "#"}]).replace('"#"', "12.50"),
        *(
            json.dumps(value)
            for value in ([], [{}], record, [record, 1], [{last_col: [1]}], None)
        ),
        *(
            json.dumps([record]) * 2,
            json.dumps([record])[:-3],
            '[{"a": NaN}]',
            "[" * 5000,
        ),
    ]
    return [
        *(("csv", text.encode()) for text in delimited_texts),
        *(("json", text.encode()) for text in json_texts),
        ("TXT", valid_csv.encode()),
        ("txt", valid_csv.encode() + b"caf\xe9"),
        ("csv", valid_csv.encode() + b"\xed\xa0\x80"),
        ("xml", b"\xff"),
    ]


def _build_landed_files():
    start_time = datetime(2025, 6, 24, 5, tzinfo=UTC)
    files = []

    def add_file(path, content, offset_seconds):
        modified_at = start_time + timedelta(seconds=offset_seconds)
        files.append(
            {"file_path": path, "modified_at": modified_at, "content": content}
        )

    for dataset, record in VALID_RECORDS.items():
        for branch, (extension, content) in enumerate(_file_variants(dataset)):
            folder = f"branch_{branch}/2025-06-{24 + branch % 2}/05"
            add_file(
                f"{folder}/{dataset}.{extension}", content, 3599.5 + branch % 3 * 0.25
            )
        valid_content = to_delimited_text([record]).encode()
        add_file(f"branch_0/2025-06-24/05/{dataset.upper()}.txt", valid_content, 3599.5)
        add_file(f"branch_1/2025-06-25/05/{dataset}.bak", valid_content, 0)
        add_file(f"branch_19/2025-06-25/05/{dataset}.txt", valid_content, 90_000)
        add_file(f"a b/c%20d/é/2025-06-24/05/{dataset}.csv", valid_content, 200_000)
    loans_content = to_delimited_text([VALID_RECORDS["loans"]], "|").encode()
    add_file("2025-06-26/23/loans.txt", loans_content, 5)
    add_file("2025-06-26/00/loans", loans_content, 5)
    for day in (27, 28):
        profile_content = to_delimited_text(
            [VALID_RECORDS["customer_profiles"]]
        ).encode()
        add_file(f"b/2025-06-{day}/00/customer_profiles.csv", profile_content, 9)
    add_file("b/2025-06-27/01/transactions.json", b"[]", 9)
    invalid_paths = [
        "loans.txt",
        "05/loans.txt",
        "b/2025-02-30/05/loans.txt",
        "b/2025-6-24/05/loans.txt",
    ]
    for path in invalid_paths + [
        f"b/2025-06-24/{suffix}" for suffix in ("24/loans.txt", "05/loans.txt.tmp")
    ]:
        add_file(path, loans_content, 1)
    return files


def _build_folder_status(rng, files):
    folders = sorted(
        {file["file_path"].rpartition("/")[0] for file in files} | {"gone"}
    )
    states = [
        (valid, saved)
        for valid in (None, True, False)
        for saved in (False, False, True)
    ]
    return [
        dict(
            zip(
                ("folder", "dataset", "valid", "saved"),
                (folder, dataset, *rng.choice(states)),
            )
        )
        for folder in folders
        for dataset in VALID_RECORDS
        if rng.random() < 0.6
    ]
