"""Surrogates for personal data. All names, addresses and numbers here are made up for the tests."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from alphaframe.llm import surrogates


def test_more_values_than_short_surrogates_get_different_ones(spark):
    names = spark.range(70_000).select(F.concat(F.lit("m Name"), "id").alias("unit"))
    mails = spark.createDataFrame([(f"{c}@example.org",) for c in "abcdefghijklmnopqrstuvwxyzàáâãäåæçèé"], "unit string")
    units = names.unionByName(mails)
    again = surrogates.draws(units, "key")
    drawn = units.join(again, "unit", "left").select(
        surrogates._surrogate(F.col("unit"), "key", F.coalesce("draw", F.lit(0))).alias("surrogate"))
    assert drawn.distinct().count() == units.count()


def test_phone_numbers_of_all_languages_are_found(spark):
    phones = ["+49 30 1234567", "+49 (0)30 1234567", "030 1234567", "0171/1234567", "+4930123456", "06 12 34 56 78",
              "0612345678", "+33 6 12 34 56 78", "+34 612 345 678", "612 345 678", "91 234 56 78", "912 34 56 78",
              "+44 20 7946 0958", "(555) 123-4567", "+1 555-123-4567"]
    others = ["01.02.2024 12:30", "0.0612345678", "0123456789", "1 612 345 678", "2024-01-02", "1234567"]
    rows = [(i, f"a {p}, b") for i, p in enumerate(phones + others)]
    found = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()
    texts = {r["doc_id"]: (r["n_replaced"], r["text"]) for r in found}
    for i, text in rows:
        n, new = texts[i]
        if i < len(phones):
            assert n == 1 and new != text and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", text), (text, new)
        else:
            assert (n, new) == (0, text)


def test_later_mentions_of_a_name_get_its_surrogate(spark):
    text = ("Mr John Smith came. Smith's dog and John left; the Smiths and Smithson stayed. "
            "Frau Dr. Weber-Lang rief an, Weber-Lang kam. Dr Who, President.")
    rows = [(1, text), (2, "Smith alone is no name here.")]
    found = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()
    texts = {r["doc_id"]: r["text"] for r in found}
    assert texts[2] == rows[1][1]
    john, smith, weber = re.match(r"Mr (\w+) (\w+) came.*Frau Dr\. (\w+) rief", texts[1]).groups()
    assert len({john, smith, weber, "John", "Smith", "Weber-Lang"}) == 6
    assert texts[1] == (f"Mr {john} {smith} came. {smith}'s dog and {john} left; the {smith}s and Smithson stayed. "
                        f"Frau Dr. {weber} rief an, {weber} kam. Dr Who, President.")


def test_letters_of_every_script_are_replaced_by_their_own(spark):
    mails = ["王伟@例子.cn", "محمد@example.org", "Łukasz@example.org", "अमर@example.org", "ႠႡႢ@example.org"]
    rows = [(i, f"x {m} y") for i, m in enumerate(mails)] + [(9, "Frau Παπαδοπούλου kam.")]
    found = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()
    texts = {r["doc_id"]: r["text"] for r in found}
    for i, mail in enumerate(mails):
        user = mail.partition("@")[0]
        new = texts[i].split()[1].partition("@")[0]
        assert len(new) == len(user) and new != user and texts[i].startswith("x ") and texts[i].endswith(" y")
    assert re.fullmatch(r"[\u4e00-\u9fff]{2}@[\u4e00-\u9fff]{2}\.cn", texts[0].split()[1])
    assert re.fullmatch(r"[\u0600-\u06ff]{4}@.*", texts[1].split()[1])
    assert re.fullmatch(r"Frau [\u0370-\u03ff]+νη kam\.", texts[9]) and texts[9] != rows[-1][1]
