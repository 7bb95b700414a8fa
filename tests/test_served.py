from launchcohort.operators.delivery import page_slice, with_position
from launchcohort.sources.tables import read_table, snapshot_query

KEY = ["cohort_week", "week_offset", "ad_id"]


def test_empty_filters_return_every_row(spark, sf0001):
    snaps = read_table(spark, sf0001, "ad_week_snapshots")
    assert snapshot_query(snaps, "", None, "", None).count() == snaps.count()


def test_name_filters_and_wildcards(spark, sf0001):
    snaps = read_table(spark, sf0001, "ad_week_snapshots")
    plain = snapshot_query(snaps, campaign="testing", ordered=False).count()
    starred = snapshot_query(snaps, campaign="test*ing", ordered=False).count()
    assert 0 < plain <= starred
    none = snapshot_query(snaps, campaign="no campaign has this name", ordered=False).count()
    assert none == 0


def test_pages_cover_every_row_once(spark, sf0001):
    snaps = read_table(spark, sf0001, "ad_week_snapshots")
    n = snaps.count()
    pages = [page_slice(snaps, KEY, p, 40) for p in range(1, n // 40 + 3)]
    seen = [tuple(r[c] for c in KEY) for pg in pages for r in pg.collect()]
    assert len(seen) == n == len(set(seen))
    numbered = with_position(snaps, KEY).orderBy("seq").collect()
    assert [r.seq for r in numbered] == list(range(1, n + 1))
    keys = [tuple(r[c] for c in KEY) for r in numbered]
    assert keys == sorted(keys)


def test_served_rows_come_ordered(spark, sf0001):
    rows = snapshot_query(read_table(spark, sf0001, "ad_week_snapshots")).collect()
    keys = [tuple(r[c] for c in KEY) for r in rows]
    assert keys == sorted(keys)
    assert "adset_id" not in snapshot_query(read_table(spark, sf0001, "ad_week_snapshots")).columns
