"""Fixed schemas of the three statement kinds and the topic layout.

Field names and their order are fixed by the market-data service's message format,
including the cash-flow spellings ``fillingDate`` and ``...Activites``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Text fields shared by every statement, in schema order.
HEADER_FIELDS = ["date", "symbol", "reportedCurrency", "cik", "filingDate",
                 "acceptedDate", "fiscalYear", "period"]

# Income statement amounts: 27 longs, 2 doubles, 2 longs.
INCOME_LONGS_A = [
    "revenue", "costOfRevenue", "grossProfit", "researchAndDevelopmentExpenses",
    "generalAndAdministrativeExpenses", "sellingAndMarketingExpenses",
    "sellingGeneralAndAdministrativeExpenses", "otherExpenses", "operatingExpenses",
    "costAndExpenses", "netInterestIncome", "interestIncome", "interestExpense",
    "depreciationAndAmortization", "ebitda", "ebit", "nonOperatingIncomeExcludingInterest",
    "operatingIncome", "totalOtherIncomeExpensesNet", "incomeBeforeTax", "incomeTaxExpense",
    "netIncomeFromContinuingOperations", "netIncomeFromDiscontinuedOperations",
    "otherAdjustmentsToNetIncome", "netIncome", "netIncomeDeductions", "bottomLineNetIncome",
]
INCOME_DOUBLES = ["eps", "epsDiluted"]
INCOME_LONGS_B = ["weightedAverageShsOut", "weightedAverageShsOutDil"]

# Balance sheet amounts: 52 longs.
BALANCE_LONGS = [
    "cashAndCashEquivalents", "shortTermInvestments", "cashAndShortTermInvestments",
    "netReceivables", "accountsReceivables", "otherReceivables", "inventory", "prepaids",
    "otherCurrentAssets", "totalCurrentAssets", "propertyPlantEquipmentNet", "goodwill",
    "intangibleAssets", "goodwillAndIntangibleAssets", "longTermInvestments", "taxAssets",
    "otherNonCurrentAssets", "totalNonCurrentAssets", "otherAssets", "totalAssets",
    "totalPayables", "accountPayables", "otherPayables", "accruedExpenses", "shortTermDebt",
    "capitalLeaseObligationsCurrent", "taxPayables", "deferredRevenue",
    "otherCurrentLiabilities", "totalCurrentLiabilities", "longTermDebt",
    "deferredRevenueNonCurrent", "deferredTaxLiabilitiesNonCurrent",
    "otherNonCurrentLiabilities", "totalNonCurrentLiabilities", "otherLiabilities",
    "capitalLeaseObligations", "totalLiabilities", "treasuryStock", "preferredStock",
    "commonStock", "retainedEarnings", "additionalPaidInCapital",
    "accumulatedOtherComprehensiveIncomeLoss", "otherTotalStockholdersEquity",
    "totalStockholdersEquity", "totalEquity", "minorityInterest",
    "totalLiabilitiesAndTotalEquity", "totalInvestments", "totalDebt", "netDebt",
]

# Cash-flow amounts: 30 longs; the filing date is spelled fillingDate here.
CASH_FLOW_HEADER = ["date", "symbol", "reportedCurrency", "cik", "fillingDate",
                    "acceptedDate", "fiscalYear", "period"]
CASH_FLOW_LONGS = [
    "netIncome", "depreciationAndAmortization", "deferredIncomeTax", "stockBasedCompensation",
    "changeInWorkingCapital", "accountsReceivables", "inventory", "accountsPayables",
    "otherWorkingCapital", "otherNonCashItems", "netCashProvidedByOperatingActivities",
    "investmentsInPropertyPlantAndEquipment", "acquisitionsNet", "purchasesOfInvestments",
    "salesMaturitiesOfInvestments", "otherInvestingActivites",
    "netCashUsedForInvestingActivites", "debtRepayment", "commonStockIssued",
    "commonStockRepurchased", "dividendsPaid", "otherFinancingActivites",
    "netCashUsedProvidedByFinancingActivities", "effectOfExchangeRateChangesOnCash",
    "netChangeInCash", "cashAtEndOfPeriod", "cashAtBeginningOfPeriod", "operatingCashFlow",
    "capitalExpenditure", "freeCashFlow",
]


def _struct(strings, typed):
    fields = [T.StructField(n, T.StringType()) for n in strings]
    fields += [T.StructField(n, t) for n, t in typed]
    fields.append(T.StructField("companyName", T.StringType()))
    return T.StructType(fields)


INCOME_SCHEMA = _struct(
    HEADER_FIELDS,
    [(n, T.LongType()) for n in INCOME_LONGS_A]
    + [(n, T.DoubleType()) for n in INCOME_DOUBLES]
    + [(n, T.LongType()) for n in INCOME_LONGS_B],
)
BALANCE_SCHEMA = _struct(HEADER_FIELDS, [(n, T.LongType()) for n in BALANCE_LONGS])
CASH_FLOW_SCHEMA = _struct(CASH_FLOW_HEADER, [(n, T.LongType()) for n in CASH_FLOW_LONGS])

INCOME = "income"
BALANCE = "balance"
CASH_FLOW = "cash_flow"

SCHEMAS = {INCOME: INCOME_SCHEMA, BALANCE: BALANCE_SCHEMA, CASH_FLOW: CASH_FLOW_SCHEMA}

# Default topic per statement kind and the service's name for each kind.
TOPICS = {INCOME: "fin.income", BALANCE: "fin.balance", CASH_FLOW: "fin.cashflow"}
QUOTE_TOPIC = "fin.quote"
COMPANY_TOPIC = "fin.company"
SERVICE_KINDS = {
    INCOME: "income-statement",
    BALANCE: "balance-sheet-statement",
    CASH_FLOW: "cash-flow-statement",
}
KIND_BY_SERVICE = {v: k for k, v in SERVICE_KINDS.items()}
TOPIC_BY_SERVICE_KIND = {SERVICE_KINDS[k]: TOPICS[k] for k in SERVICE_KINDS}
PERIODS = ["Q1", "Q2", "Q3", "Q4"]

# Cash-flow columns that share a name with income or balance-sheet columns.
CASH_FLOW_SHARED = ["netIncome", "depreciationAndAmortization", "accountsReceivables", "inventory"]

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kpartition", T.IntegerType()),
    T.StructField("koffset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])

COMPANY_COLUMNS = ["symbol", "companyName", "cik", "exchange", "sector", "currency"]


def field_names(kind: str) -> list[str]:
    return [f.name for f in SCHEMAS[kind].fields]


def numeric_fields(kind: str) -> list[T.StructField]:
    return [f for f in SCHEMAS[kind].fields if not isinstance(f.dataType, T.StringType)]
