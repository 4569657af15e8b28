import datetime as dt

from martworks.plans.payment_files import load_payment_files, rejected_operations
from martworks.sources.sinks import read_days

ID = "0a1b2c3d-0000-4000-8000-00000000000F"
SCHEMA = "line_no long, feed string, file_date date, line string"


def _lines(spark, day, feed, *lines):
    return spark.createDataFrame([(i, feed, dt.date(2024, 4, day), line) for i, line in enumerate(lines)], SCHEMA)


def test_first_invalid_field_is_named(spark):
    # Made-up lines, most of them damaged on purpose.
    cases = {
        f"{ID};1;-2;430;NO;done;sale;100;2024-04-01 10:00:00.1": None, f"{ID};;;;;;;;": None, "": "field_count",
        f"{ID};1;2;430;NO;done;sale;100": "field_count", f"{ID};1;2;430;NO;do\"ne;sale;100;;": "field_count",
        f" {ID};x;2;430;NO;done;sale;1;": "operation_id", ";x;2;430;NO;done;sale;1;": "operation_id", f"{ID}\r;1;2;430;NO;done;sale;1;": "operation_id",
        f"{ID};1\r;2;430;NO;done;sale;1;": "account_number_from", f"{ID};+1;y;430;NO;done;sale;1;": "account_number_from",
        f"{ID};1;9223372036854775808;430;NO;done;sale;1;": "account_number_to", f"{ID};1;2;32768;NO;done;sale;1;": "currency_code",
        f"{ID};1;2;430;NO;done;sale;1.0;": "amount", f"{ID};1;2;430;NO;done;sale;٣;": "amount",
        f"{ID};1;2;430;NO;done;sale;1;2024-02-30 10:00:00": "transaction_dt", f"{ID};1;2;430;NO;done;sale;1;2024-04-01 10:00:00.": "transaction_dt",
        f"{ID};1;2;430;NO;done;sale;1;2024-04-01": "transaction_dt", f"{ID};1;2;430;NO;done;sale;1;2024-04-01 24:00:00": "transaction_dt",
    }
    rows = rejected_operations(_lines(spark, 1, "transactions", *cases, "x")).collect()
    assert {r.line: r.reason for r in rows if r.line != "x"} == {line: reason for line, reason in cases.items() if reason}
    assert {r.day_rejected for r in rows} == {len(rows)}


def test_a_day_loaded_again_replaces_only_itself(spark, scratch):
    good = f"{ID};1;2;430;NO;done;sale;100;2024-04-01 10:00:00"

    def load(lines):
        return {(r.feed, r.file_date.day): (r.lines, r.loaded, r.rejected, str(r.control_sum)) for r in load_payment_files(spark, lines, scratch).collect()}

    first = load(_lines(spark, 1, "transactions", good, good, "bad").union(_lines(spark, 2, "transactions", good))
                 .union(_lines(spark, 1, "currencies", "2024-04-01 00:00:00;430;420;1.25", ";;;", ";;;123")).union(_lines(spark, 1, "others", "x")))
    assert first == {("transactions", 1): (3, 2, 1, "200.000"), ("transactions", 2): (1, 1, 0, "100.000"), ("currencies", 1): (3, 2, 1, "1.250")}
    assert load(_lines(spark, 1, "transactions", "bad", "worse")) == {("transactions", 1): (2, 0, 2, "0.000")}
    staged = read_days(spark, f"{scratch}/stg_transactions", "file_date").collect()
    assert [(r.file_date.day, r.operation_id, r.amount) for r in staged] == [(2, ID, 100)]
    rejected = read_days(spark, f"{scratch}/stg_transactions_rejected", "file_date").collect()
    assert sorted((r.file_date.day, r.line, r.reason) for r in rejected) == [(1, "bad", "field_count"), (1, "worse", "field_count")]
    assert read_days(spark, f"{scratch}/stg_currencies", "file_date").count() == 2
