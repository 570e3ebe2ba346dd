"""Cleaning of a raw export, CSV reading, and fare rules on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from faretrack import schemas
from faretrack.operators import cleaning, pricing
from faretrack.sources.raw_export import read_raw_csv
from faretrack.sources.tables import read_declared

COLS = [f.name for f in schemas.RAW_HISTORY.fields]


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_HISTORY)


def base(**over):
    row = {"id": "a", "timestamp": 1544952607.89, "cab_type": "Velo", "name": "VeloX", "price": "10.5",
           "distance": 1.0, "surge_multiplier": 1.0, "source": "Harbor Gate", "destination": "Mill Cross",
           "temperature": 40.0, "precipIntensity": 0.0}
    row.update(over)
    return tuple(row[c] for c in COLS)


@pytest.mark.parametrize("price,kept", [
    ("NA", None), ("null", None), ("NaN", None), ("", None), ("abc", None), ("$14.00", None), ("12,5", None),
    ("9.5.1", None), ("--", None), (None, None), ("0", 0.0), ("-1", -1.0), (" 13.5 ", 13.5), ("7", 7.0),
])
def test_price_parsing(spark, price, kept):
    out = cleaning.clean_rides(raw_frame(spark, [base(price=price)])).collect()
    assert (len(out) == 0) if kept is None else out[0].price == kept


def test_time_and_nan(spark):
    row = cleaning.clean_rides(raw_frame(spark, [base(distance=float("nan"))])).first()
    assert row.timestamp == dt.datetime(2018, 12, 16, 9, 30, 7)
    assert row.distance is None
    audit = cleaning.cleaning_audit(raw_frame(spark, [base(), base(price="NA"), base()])).first()
    assert (audit.rows_loaded, audit.rows_dropped, audit.rows_kept) == (3, 1, 2)


def test_missing_column_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "raw")
    raw_frame(spark, [base()]).drop("precipIntensity").write.parquet(path)
    with pytest.raises(ValueError, match="precipIntensity"):
        read_declared(spark, path, schemas.RAW_HISTORY)
    csv = os.path.join(scratch_dir, "raw_csv")
    raw_frame(spark, [base()]).drop("surge_multiplier").write.option("header", True).csv(csv)
    with pytest.raises(ValueError, match="surge_multiplier"):
        read_raw_csv(spark, csv)


def test_csv_round_trip_with_null_tokens(spark, scratch_dir):
    # A made-up wide export: extra columns, shuffled order, null tokens and junk.
    lines = ["extra,precipIntensity,price,id,timestamp,name,cab_type,distance,surge_multiplier,source,"
             "destination,temperature",
             "x,0.1,12.5,a,1544952607.89,VeloX,Velo,1.5,1.0,Harbor Gate,Mill Cross,40",
             "x,NA,N/A,b,1544952608,VeloX,Velo,NA,1.0,Harbor Gate,Mill Cross,nan",
             "x,,abc,c,,VeloX,Velo,2,,Harbor Gate,Mill Cross,41",
             "x,0,0,d,1544952609,VeloX,Velo,null,1.2,Harbor Gate,Mill Cross,42"]
    path = os.path.join(scratch_dir, "export.csv")
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    out = {r.id: r for r in cleaning.clean_rides(read_raw_csv(spark, path)).collect()}
    assert set(out) == {"a", "d"}
    assert out["a"].price == 12.5 and out["a"].precipIntensity == 0.1 and out["a"].temperature == 40.0
    assert out["d"].price == 0.0 and out["d"].distance is None


def test_rules_by_least_squares(spark):
    hist = spark.createDataFrame(
        [("A", 1.0, 8.0), ("A", 2.0, 10.0), ("A", 3.0, 12.0), ("B", 2.0, 5.0), ("B", 2.0, 7.0),
         ("A", 0.0, 3.0), ("A", 2.0, -1.0), (None, 1.0, 4.0), (None, 3.0, 8.0)],
        "name string, distance double, price double")
    rules = {r.name: r for r in pricing.pricing_rules(hist).collect()}
    assert (rules["A"].rate_per_mile, rules["A"].base_fare) == (2.0, 6.0)
    assert rules["B"].rate_per_mile is None and rules["B"].base_fare is None
    assert (rules[None].rate_per_mile, rules[None].base_fare) == (2.0, 2.0)


def test_rule_fare_rounds_half_away_from_zero(spark):
    # 1.125 and -1.125 are exact halves of a cent; 1.005 is stored just below its half.
    df = spark.createDataFrame([(1.0, 1.0, 0.125, 1.0), (-1.0, 1.0, 0.0, 1.125), (1.0, 1.0, 0.005, 1.0)],
                               "distance double, surge_multiplier double, base_fare double, rate_per_mile double")
    got = [r.f for r in df.select(pricing.rule_fare_expr().alias("f")).collect()]
    assert got == [1.13, -1.13, 1.0]


def test_earliest_rides_put_missing_times_last(spark):
    rows = [base(id="z", timestamp=None), base(id="b", timestamp=100.0), base(id="a", timestamp=100.5),
            base(id="c", timestamp=50.0)]
    out = cleaning.earliest_rides(cleaning.clean_rides(raw_frame(spark, rows)), 3).collect()
    assert [r.id for r in out] == ["c", "a", "b"]
    plan = cleaning.earliest_rides(cleaning.clean_rides(raw_frame(spark, rows)), 3)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_line_end_signs_after_a_price_only_drop_it(spark):
    from faretrack.functions.values import parse_plain_decimal

    prices = spark.createDataFrame([("1\u2028",), ("1\u0085",), (" 2.5\n",)], "price string")
    assert [r[0] for r in prices.select(parse_plain_decimal(prices.price)).collect()] == [None, None, 2.5]


def test_quoted_csv_fields_keep_their_columns(spark, scratch_dir):
    from faretrack import schemas
    from faretrack.sources.raw_export import read_raw_csv

    names = [field.name for field in schemas.RAW_HISTORY.fields]
    values = {name: "1" for name in names} | {names[-1]: "7.5", names[1]: '"says ""go"", then\nstops"'}
    with open(f"{scratch_dir}/rides.csv", "w", encoding="utf-8") as file:
        file.write(",".join(names) + "\n" + ",".join(values[name] for name in names) + "\n")
    rows = read_raw_csv(spark, f"{scratch_dir}/rides.csv").collect()
    assert len(rows) == 1 and str(rows[0][names[-1]]) == "7.5"


def test_csv_fields_with_line_breaks_survive_in_any_file(spark, scratch_dir):
    # Made-up odd text: a break in the last field, doubled quotes, a backslash, blanks and words for "no value".
    head = "price,source,id,timestamp,cab_type,name,distance,surge_multiplier,destination,temperature,precipIntensity"
    files = {
        "a.csv": [head, '12.5,"two', 'lines",1,1.77E9,Lyft,"say ""hi""",1,1,x\\,40,0'],
        "b.csv": [head, " 7 , lead,2,1.77E9,NA,NULL,N/A,nan,None,,0", "x,b,3,0,c,n,1,1,d,1,1"],
    }
    for name, lines in files.items():
        with open(f"{scratch_dir}/{name}", "w", newline="") as out:
            out.write("\n".join(lines) + "\n")
    rows = {row.id: row for row in cleaning.clean_rides(read_raw_csv(spark, scratch_dir)).collect()}
    assert set(rows) == {"1", "2"}
    assert (rows["1"].source, rows["1"].name, rows["1"].destination) == ("two\nlines", 'say "hi"', "x\\")
    odd = rows["2"]
    assert (odd.price, odd.source, odd.cab_type, odd.name, odd.distance, odd.destination) == (7.0, " lead", None, None, None, "None")
