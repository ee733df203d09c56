"""Tests for cleaning, encoding, scaling and column alignment on handwritten rows."""

import pytest

from tabflow.functions.records import (
    find_missing_inputs,
    align_record,
    named,
    record_of,
)
from tabflow.operators import cleaning, encoding, joins, pairing, profiling
from tabflow.operators.forms import (
    FormField,
    fill_defaults,
    to_form_encoded_record,
    violations,
)
from tabflow.operators.preprocessing import Preprocessing, fit_preprocessing
from tabflow.schema import FeatureSpec
from tests.helpers import collect_sorted_rows, make_df

FORM_FIELDS = (
    FormField("age", "person", "years", low=18, high=100, default=35),
    FormField(
        "gender",
        "person",
        "gender",
        low=0,
        high=1,
        default=1,
        choices=("Male", "Female"),
    ),
)


def test_drop_columns_matches_exact_names(spark):
    df = spark.sql("SELECT 1 AS A, 2 AS `Unnamed: 0`, 3 AS `b.c`, 4 AS a")
    result_df = cleaning.drop_columns(df, ["a", "Unnamed: 0", "B.C", "absent"])
    assert (result_df.columns, collect_sorted_rows(result_df)) == (
        ["A", "b.c"],
        [(1, 3)],
    )


def test_null_and_nan_count_as_missing_but_strings_do_not(spark):
    df = make_df(
        spark,
        "`x.y` double, s string",
        [(float("nan"), "a"), (None, "b"), (1.0, ""), (2.0, "NaN")],
    )
    assert collect_sorted_rows(cleaning.drop_incomplete(df)) == [
        (1.0, ""),
        (2.0, "NaN"),
    ]
    assert collect_sorted_rows(profiling.missing_counts(df, df.columns)) == [
        ("x.y", 2, 50.0, 2)
    ]
    assert profiling.missing_counts(cleaning.drop_incomplete(df), df.columns).isEmpty()


def test_separate_and_join_labels_round_trip(spark):
    df = make_df(spark, "id int, x int, y int", [(1, 5, 0), (2, 6, 1), (3, 7, 1)])
    features_df, labels_df = cleaning.separate_label(df, ["id"], "y")
    assert collect_sorted_rows(
        pairing.join_labels(features_df, labels_df, ["id"], "y")
    ) == collect_sorted_rows(df)
    invalid_labels_df = make_df(
        spark, "id int, y int", [(1, 0), (2, 1), (2, 1), (9, 0)]
    )
    joined_df = pairing.join_labels(features_df, invalid_labels_df, ["id"], "y")
    assert collect_sorted_rows(joined_df) == [(1, 5, 0)]
    assert pairing.report_unmatched_rows(features_df, invalid_labels_df, joined_df) == (
        2,
        3,
    )
    with pytest.raises(ValueError, match="'Y'"):
        cleaning.separate_label(df, ["id"], "Y")


def test_select_features_skips_missing_columns_and_puts_undeclared_last(spark):
    spec = FeatureSpec("y", numeric=("b", "gone", "a"), categorical=("c",))
    df = spark.sql("SELECT 1 AS extra, 1 AS c, 1 AS a, 1 AS b, 1 AS y, 1 AS id")
    assert cleaning.select_features(df, spec, ["id"]).columns == [
        "id",
        "b",
        "a",
        "c",
        "extra",
    ]
    assert collect_sorted_rows(profiling.table_shape(df, spec)) == [(1, 6, 2, 1)]


@pytest.mark.parametrize(("labels", "ratio"), [([0, 1, 1, 1], 1 / 3), ([0, 0], None)])
def test_imbalance_ratio_is_always_class_0_over_class_1(spark, labels, ratio):
    assert (
        make_df(spark, "y int", [(y,) for y in labels])
        .agg(profiling.imbalance_ratio("y"))
        .first()[0]
        == ratio
    )


def test_label_encode_uses_lexicographic_order_and_warns_on_missing_column(
    spark, caplog
):
    df = make_df(
        spark, "id int, v string", list(enumerate(["b", "a", "b", "Z", "10", "2"]))
    )
    encoded_df, vocabulary = encoding.label_encode(df, ["v", "V"], ["id"])
    assert [code for _, code in collect_sorted_rows(encoded_df)] == [4, 3, 4, 2, 0, 1]
    assert "'V' is absent" in caplog.text
    assert collect_sorted_rows(
        encoding.decode(encoded_df, encoding.collect_vocabularies(vocabulary))
    ) == collect_sorted_rows(df)


def test_vocabulary_too_large_to_broadcast_gives_same_codes(
    spark, monkeypatch, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    values = [7 if i % 3 == 0 else i for i in range(900)]
    encoded_df, vocabulary = encoding.label_encode(
        make_df(spark, "id int, v int", list(enumerate(values))), ["v"], ["id"]
    )
    categories = sorted(set(map(str, values)))
    assert [code for _, code in collect_sorted_rows(encoded_df)] == [
        categories.index(str(value)) for value in values
    ]
    unseen_df = make_df(spark, "id int, v int", [(1, None), (2, -4)])
    assert collect_sorted_rows(
        encoding.encode(unseen_df, vocabulary, ["v"], ["id"])
    ) == [(1, -1), (2, -1)]


def test_preprocessing_fits_on_training_data_only_and_round_trips(spark, tmp_path):
    schema = "id int, x int, flat double, s string, code int, extra int"
    train_df = make_df(
        spark,
        schema,
        [(1, 1, 0.1, "b", 10, 0), (2, 2, 0.1, "a", 2, 0), (3, 3, 0.1, "a", 2, 0)],
    )
    fitted = fit_preprocessing(train_df, ["x", "flat"], ["s", "code"], ["extra"])
    fitted.save(spark, str(tmp_path))
    assert Preprocessing.load(spark, str(tmp_path)) == fitted
    test_df = make_df(
        spark, schema, [(4, 3, 2.1, "b", 2, 8), (5, 2, 0.1, "unseen", None, 9)]
    )
    (_, seen_vector), (_, unseen_vector) = collect_sorted_rows(
        fitted.assemble(test_df, ["id"])
    )
    assert seen_vector == pytest.approx([1.224745, 2, 0, 1, 1, 0, 8])
    assert unseen_vector == [0, 0, 0, 0, 0, 0, 9]


def test_align_record_adds_missing_columns_and_preserves_nulls(spark):
    df = make_df(spark, "c int, a int, z int", [(3, None, 9)])
    record = record_of(df)
    assert df.select(
        *named(align_record(record, ["a", "b", "c"]))
    ).first().asDict() == {"a": None, "b": 0, "c": 3}
    assert find_missing_inputs(record, ["a", "b", "c"]) == ["b"]
    assert align_record(record, None) is record


def test_bounds_are_inclusive_and_unknown_choices_get_form_code_0(spark):
    df = make_df(
        spark,
        "age int, gender string",
        [(17, "Male"), (18, "Female"), (100, "x"), (101, None)],
    )
    validated_df = df.select(
        "age",
        violations(df, FORM_FIELDS),
        to_form_encoded_record(df, FORM_FIELDS)["gender"],
    )
    assert collect_sorted_rows(validated_df) == [
        (17, "age", 0),
        (18, "", 1),
        (100, "gender", 0),
        (101, "age,gender", 0),
    ]


def test_fill_defaults_is_idempotent_for_field_values(spark):
    schema = "id int, person struct<age: int, gender: string>"
    filled_df = fill_defaults(
        make_df(spark, schema, [(1, None), (2, {"age": 5, "gender": ""})]),
        FORM_FIELDS,
        ["id"],
    )
    assert collect_sorted_rows(filled_df) == [
        (1, 35, "Female", 2, True),
        (2, 5, "", 0, False),
    ]
    assert collect_sorted_rows(fill_defaults(filled_df, FORM_FIELDS, ["id"])) == [
        (1, 35, "Female", 0, True),
        (2, 5, "", 0, False),
    ]
