"""The bank's vocabulary: file layouts and the values that its coded fields may take."""

# Fields of a delivered transaction file and of a customer file, in file order.
TRANSACTION_FIELDS = (
    "transaction_id",
    "account_id",
    "transaction_date",
    "amount",
    "transaction_type",
    "merchant_category",
    "status",
)
CUSTOMER_FIELDS = (
    "account_id",
    "full_name",
    "age",
    "province",
    "customer_since",
    "account_type",
)

# What makes two records copies of one transaction: in the whole feed, and when each file is cleaned on its own.
TRANSACTION_KEY = ("transaction_id",)
DELIVERY_TRANSACTION_KEY = ("delivery_id", "transaction_id")

# Allowed values of the coded fields.
TRANSACTION_TYPES = ("DEBIT", "CREDIT", "TRANSFER", "FEE")
STATUSES = ("COMPLETED", "PENDING", "FAILED", "REVERSED")
ACCOUNT_TYPES = ("CHEQUING", "SAVINGS", "BUSINESS")
AGE_RANGE = (18, 100)

# Customer segments, from the most to the least valuable.
SEGMENTS = ("HIGH_VALUE", "NEW_CUSTOMER", "AT_RISK", "DORMANT")

# Why cleaning rejects a record, in the order in which the rules are applied.
REJECTION_REASONS = ("invalid_transaction_type", "unparseable_date", "null_amount")

# Types of one amount and of a sum of amounts, in Canadian dollars.
MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"
