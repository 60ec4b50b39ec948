"""Messages made from raw records, against values written out by hand; the records are made up."""

import json

from tickweave.operators import records


def test_messages_hold_the_raw_fields_of_their_kind(spark):
    fields = [*dict.fromkeys(records.QUOTE_FIELDS + records.HISTORY_FIELDS)]
    raw = [("gold-data", "quote", {"price": "2,040.10", "change": "", "datetime": "2024-01-02T10:00:00Z", "last": "7"}),
           ("gold-history", "history", {"date": "02/01/2024", "last": "2.040,10", "volume": "1.2K", "price": "7"}),
           ("gold-data", "quote", {"price": "1"})]
    df = spark.createDataFrame([(topic, kind, *[r.get(f) for f in fields]) for topic, kind, r in raw],
                               "topic string, kind string, " + ", ".join(f"`{f}` string" for f in fields))
    got = [(r["topic"], r["key"], json.loads(r["value"])) for r in records.encode_messages(df).collect()]
    assert got == [
        ("gold-data", "2024-01-02T10:00:00Z", {"price": "2,040.10", "change": "", "datetime": "2024-01-02T10:00:00Z"}),
        ("gold-history", "02/01/2024", {"date": "02/01/2024", "last": "2.040,10", "volume": "1.2K"}),
        ("gold-data", None, {"price": "1"})]
