"""Schemas for the bank's five datasets, shared by the read, validation and write steps."""

from datetime import date

from tillbook.functions.dates import DAY_FORMAT, MONTH_FORMAT
from tillbook.schema import Schema

# Default as-of date for reports.
REPORTING_DAY = date(2025, 6, 30)

# Default cipher key for jobs that always encrypt.
LOAN_CIPHER_KEY = 30

# A drop is one hourly delivery. ARRIVAL_ORDER sorts all rows of a dataset, oldest first.
DROP_COLUMNS = ("drop_date", "drop_hour")
ARRIVAL_ORDER = (*DROP_COLUMNS, "file_id", "row_no")
DELIVERY_COLUMNS = {
    "file_id": "bigint",
    "row_no": "bigint",
    "drop_date": "date",
    "drop_hour": "string",
}

# Allowed values for the enum fields.
GENDERS = ("Male", "Female")
PRODUCT_TYPES = ("CreditCard", "Savings", "PremiumAccount")
CUSTOMER_TIERS = ("Gold", "Platinum", "Silver")
COMPLAINT_CATEGORIES = (
    "Unauthorized Transaction",
    "Delayed Refund",
    "Card Not Working",
    "Loan Application Rejected",
    "Account Locked",
    "Incorrect Charges",
    "Mobile App Issues",
    "Poor Customer Service",
    "ATM Withdrawal Failed",
    "KYC Verification Delay",
)
LOAN_TYPES = (
    "Personal Loan",
    "Auto Loan",
    "Home Loan",
    "Credit Card Loan",
    "Education Loan",
    "Business Loan",
    "Medical Loan",
    "Travel Loan",
    "Top-Up Loan",
    "Loan Against Deposit",
)

_CUSTOMER_FOREIGN_KEY = {"foreign": "customer_profiles.customer_id"}
_DAY_FIELD = {"type": "date", "func": "check_date", "format": DAY_FORMAT}
_MONTH_FIELD = {"type": "date", "func": "check_date", "format": MONTH_FORMAT}
_INT_AMOUNT_FIELD = {"type": "int", "func": "is_positive"}
_FLOAT_AMOUNT_FIELD = {"type": "float", "func": "is_positive"}

BANK = Schema(
    {
        "customer_profiles": {
            "customer_id": {
                "type": "str",
                "regex": r"CUST\d{6}",
                "format": "CUST{i:06d}",
            },
            "name": {"type": "str"},
            "gender": {"type": "str", "enum": GENDERS},
            "age": {"type": "int", "range": (18, 80)},
            "city": {"type": "str"},
            "account_open_date": _DAY_FIELD,
            "product_type": {"type": "str", "enum": PRODUCT_TYPES},
            "customer_tier": {"type": "str", "enum": CUSTOMER_TIERS},
        },
        "support_tickets": {
            "ticket_id": {
                "type": "str",
                "regex": r"TICKET\d{6}",
                "format": "TICKET{i:06d}",
            },
            "customer_id": _CUSTOMER_FOREIGN_KEY,
            "complaint_category": {"type": "str", "enum": COMPLAINT_CATEGORIES},
            "complaint_date": _DAY_FIELD,
            "severity": {"type": "int", "range": (0, 10)},
        },
        "credit_cards_billing": {
            "bill_id": {"type": "str", "regex": r"BILL\d{7}", "format": "BILL{i:07d}"},
            "customer_id": _CUSTOMER_FOREIGN_KEY,
            "month": _MONTH_FIELD,
            "amount_due": _FLOAT_AMOUNT_FIELD,
            "amount_paid": _FLOAT_AMOUNT_FIELD,
            "payment_date": _DAY_FIELD,
        },
        "transactions": {
            "sender": _CUSTOMER_FOREIGN_KEY,
            "receiver": _CUSTOMER_FOREIGN_KEY,
            "transaction_amount": _INT_AMOUNT_FIELD,
            "transaction_date": _DAY_FIELD,
        },
        "loans": {
            "customer_id": _CUSTOMER_FOREIGN_KEY,
            "loan_type": {"type": "str", "enum": LOAN_TYPES},
            "amount_utilized": _INT_AMOUNT_FIELD,
            "utilization_date": _DAY_FIELD,
            "loan_reason": {"type": "str", "sensitive": True},
        },
    }
)

PROFILES = BANK["customer_profiles"]
TICKETS = BANK["support_tickets"]
BILLS = BANK["credit_cards_billing"]
TRANSACTIONS = BANK["transactions"]
LOANS = BANK["loans"]
