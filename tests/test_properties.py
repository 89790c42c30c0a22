"""Property tests: cleaners never raise, keys stay unique, codes stay dense."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from riskfold import schemas
from riskfold.functions import calendar
from riskfold.operators import cleaning, encoding
from riskfold.operators.latest import latest_per_key

dirty = st.one_of(st.none(), st.text(alphabet="0123456789.-_, ,aZ#é", max_size=12))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(*[dirty] * 21), min_size=1, max_size=20))
def test_financial_cleaning_never_raises(spark, rows):
    df = spark.createDataFrame(
        [("C",) + r[1:] + (dt.date(2023, 1, 1),) for r in rows], schemas.CUST_FINANCIALS
    )
    kept = cleaning.clean_financials(df).count()
    rejected = cleaning.rejected_rows(spark.createDataFrame([], schemas.CUST_ATTRIBUTES), df).count()
    assert kept + rejected == len(rows)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "A"]), st.integers(-3, 3) | st.none()), min_size=1, max_size=40))
def test_latest_one_row_per_key_and_codes_dense(spark, rows):
    df = spark.createDataFrame(rows, "k string, v int")
    out = latest_per_key(df, ["k"], ["v"]).collect()
    assert len(out) == len({k for k, _ in rows})
    vocab = encoding.fit_vocabulary(encoding.category_values(df, ["k"])).collect()
    assert sorted(r.code for r in vocab) == list(range(len(vocab)))


@given(st.dates(dt.date(2000, 1, 1), dt.date(2030, 1, 1)), st.dates(dt.date(2000, 1, 1), dt.date(2030, 1, 1)))
def test_month_starts_cover_range(start, end):
    months = calendar.month_starts(start, end)
    assert all(m.day == 1 and start.replace(day=1) <= m <= end for m in months)
    assert len(months) == max(0, (end.year - start.year) * 12 + end.month - start.month + 1)
