"""Fixed values the analyses depend on.

They are business rules of the retail data, stated once so every job uses
the same lists.
"""

# Stock codes that are not products (postage, fees, manual adjustments,
# discounts, samples ...). Basket analysis removes them by exact,
# case-sensitive match.
NON_PRODUCT_CODES = (
    "POST", "D", "DOT", "M", "CRUK", "C2", "S", "A", "B", "P", "ADJUST",
    "AMAZONFEE", "BANK CHARGES", "CASH", "DCGS", "DISCOUNT", "FEES", "FW",
    "GIFT", "GOWARE", "INVOICE", "MANUAL", "MISSING", "PADS", "PAID", "PB",
    "PC", "READYMADE", "REC", "SPARE", "TEST", "VOUCHER", "SM",
)

# Field values that a CSV export uses for "no value"; they are read as null
# (the empty field is handled separately).
NULL_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Header of the raw sales export as it arrives in CSV form.
RAW_CSV_HEADER = (
    "Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price",
    "Customer ID", "Country",
)

# The eight raw columns after header clean-up, in export order.
RAW_COLUMNS = (
    "invoice", "stockcode", "description", "quantity", "invoicedate", "price",
    "customer_id", "country",
)

# Segment names, in the order their rules are tried.
SEGMENT_VIP = "VIP"
SEGMENT_LOST = "Lost"
SEGMENT_ACTIVE = "Active"
SEGMENT_LOW_VALUE = "Low value"
SEGMENT_REGULAR = "Regular"

# RFM features in the order the segmentation model stores them.
RFM_FEATURES = ("recency", "frequency", "monetary")

# KPI categories of the dashboard.
KPI_GENERAL = "General"
KPI_PREDICTIONS = "Predictions"
KPI_CLUSTERING = "Clustering"
KPI_RECOMMENDATIONS = "Recommendations"

# Forecast sources.
SOURCE_MODEL = "model"
SOURCE_FALLBACK = "fallback"
