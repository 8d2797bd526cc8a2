"""Business defaults. Operators and jobs take each of them as a parameter."""

from datetime import date

# As-of date and comparison years for the named queries.
SNAPSHOT = date(2011, 12, 10)
YEARS = (2009, 2010, 2011)

# Calendar days without a purchase after which a customer counts as churned.
CHURN_DAYS = 90

# Forecast horizon and backtest holdout length, in weeks.
HORIZON = 8

HOME_COUNTRY = "United Kingdom"
SEED = 42
