"""Check lists declared as a table."""

from tollgate.sources.tables import as_validations, declared_checks


def test_declared_checks_in_seq_order_with_repeats(spark):
    specs = spark.createDataFrame(
        [(1, "f", "b", "validPlate", 2), (2, "f", "a", "notNull", 1), (3, "f", "b", "validPlate", 3),
         (4, "g", "a", "notNull", 1)],
        "spec_id long, dataflow string, field string, rule string, seq int")
    pairs = declared_checks(specs, "f")
    assert pairs == [("a", "notNull"), ("b", "validPlate"), ("b", "validPlate")]
    assert as_validations(pairs) == [{"field": "a", "validations": ["notNull"]},
                                     {"field": "b", "validations": ["validPlate", "validPlate"]}]
