"""Small hand-made inputs with known answers (made up for the tests)."""

from datetime import date
from decimal import Decimal

from launchcohort.schemas import COHORT_INPUT_COLUMNS

# (ad_id, date_start, campaign_name, spend, purchases, revenue): launch edge cases.
EDGE_ROWS = [
    ("A", "2024-10-26", "Testing", 0, 3, 30),        # before launch, dropped
    ("A", "2024-11-03", "Testing", 10, 4, 7),        # Sunday launch
    ("A", "2024-11-09", "Testing", 0, 6, 7),         # day 6: week 1 reaches exactly 10 and 1.4
    ("A", "2024-11-10", "Testing", 0, 12, 100),      # day 7: revenue without spend
    ("A", "2024-11-30", "Testing", 5, 0, 0),         # day 27 kept; week 3 missing
    ("A", "2024-12-01", "Testing", 5, 50, 500),      # day 28 dropped
    ("B", "2024-11-04", "x TESTING", 10, 9, 100),    # Monday launch, one purchase short
    ("B", "2024-11-11", "x TESTING", 100, 10, "139.99"),  # ROAS just short
    ("B", "2024-11-18", "x TESTING", 1, 10, 2),      # first hit in week 3
    ("C", "2024-11-04", "Testing", 0, 20, 200),      # never spends
    ("D", "2024-11-04", "Scaling", 1, 20, 200),      # other campaign
    ("E", "2024-11-04", None, 1, 20, 200),           # null campaign
    ("F", "2024-10-28", "Testing", 1, 0, 0),         # never hits
]


def edge_daily(spark, rows=EDGE_ROWS):
    data = [
        (ad, f"Video {ad}", f"set-{ad}", f"Set {ad}", f"camp-{ad}", camp,
         date.fromisoformat(d), 100, Decimal(str(s)), p, Decimal(str(r)))
        for ad, d, camp, s, p, r in rows
    ]
    schema = (
        "ad_id string, ad_name string, adset_id string, adset_name string, campaign_id string, "
        "campaign_name string, date_start date, impressions bigint, spend decimal(18,6), "
        "purchases bigint, revenue decimal(18,6)"
    )
    return spark.createDataFrame(data, schema).select(*COHORT_INPUT_COLUMNS)


# Expected ad-week rows: (cohort_week, week_offset, ad_id, spend, purchases, revenue, roas,
# hit_bucket, hit_cum).
EDGE_AD_WEEKS = [
    ("2024-10-28", 1, "A", 10, 10, 14, 1.4, 1, 1),
    ("2024-10-28", 1, "F", 1, 0, 0, 0.0, 0, 0),
    ("2024-10-28", 2, "A", 0, 12, 100, 0.0, 0, 1),
    ("2024-10-28", 4, "A", 5, 0, 0, 0.0, 0, 1),
    ("2024-11-04", 1, "B", 10, 9, 100, 10.0, 0, 0),
    ("2024-11-04", 2, "B", 100, 10, 139.99, 1.3999, 0, 0),
    ("2024-11-04", 3, "B", 1, 10, 2, 2.0, 1, 1),
]

EDGE_DASHBOARD = [
    ("04-Nov-24", 1, 29, 100.0, 100.0, 100.0, 0.0),
    ("28-Oct-24", 2, 4, 50.0, 0.0, 0.0, 0.0),
    ("Total", 3, 33, 66.7, 33.3, 33.3, 0.0),
]

EDGE_GRID = {
    ("2024-10-28", 1): (50.0, 2), ("2024-10-28", 2): (50.0, 2),
    ("2024-10-28", 3): (50.0, 2), ("2024-10-28", 4): (50.0, 2),
    ("2024-11-04", 1): (0.0, 1), ("2024-11-04", 2): (0.0, 1),
    ("2024-11-04", 3): (100.0, 1), ("2024-11-04", 4): (100.0, 1),
}
