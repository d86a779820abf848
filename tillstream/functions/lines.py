"""Business rules for invoice lines, as SQL expressions over the columns of `schema.FIELDS`."""

IS_PRICED = "(unit_price > 0 AND unit_price < CAST('Infinity' AS DOUBLE))"

IS_SALE = f"(quantity > 0 AND {IS_PRICED})"
IS_RETURN = f"(quantity < 0 AND {IS_PRICED})"

# Valid dates fall in the UTC years 1970 to 2099. Anything else is a data entry error.
IS_DATED = "(invoice_date >= 0 AND invoice_date < 4102444800000)"

# UTC epoch day (days since 1970-01-01) of a line with a valid date.
INVOICE_DAY = "(invoice_date DIV 86400000)"

# Cast to BIGINT first because abs() overflows on the minimum 32-bit integer.
UNITS = "abs(CAST(quantity AS BIGINT))"
AMOUNT = f"({UNITS} * unit_price)"
SALES_AMOUNT = f"(CASE WHEN {IS_SALE} THEN {AMOUNT} ELSE 0 END)"
RETURNS_AMOUNT = f"(CASE WHEN {IS_RETURN} THEN {AMOUNT} ELSE 0 END)"

# Guests have no customer ID, so their lines are keyed by invoice number.
MESSAGE_KEY = "coalesce(customer_id, invoice_no)"

# Processing-time month of an ingested line.
LOAD_MONTH = "substring(hour_folder, 1, 7)"
