"""Classify column content from data dictionary metadata, using data stewards' tags as training labels."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.dictionaries.meanings import tokenize_column_metadata

_NUM_FEATURES = 1 << 12
_SMOOTHING = 0.05


def fit_content_model(labeled_df: DataFrame) -> PipelineModel:
    """Fit a naive Bayes classifier to dictionary entries that have a `content_label`.

    The model is count-based, so it trains in one pass, tolerates some label noise and is deterministic.
    """
    label_indexer = StringIndexer(
        inputCol="content_label", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(labeled_df)
    stages = [
        HashingTF(
            inputCol="clues",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=_SMOOTHING),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_label",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(
        label_indexer.transform(_with_feature_tokens(labeled_df))
    )


def predict_content(model: PipelineModel, entries_df: DataFrame) -> DataFrame:
    """Add `predicted_label` to dictionary entries."""
    return model.transform(_with_feature_tokens(entries_df)).select(
        *entries_df.columns, "predicted_label"
    )


def _with_feature_tokens(entries_df: DataFrame) -> DataFrame:
    """Add a bag of feature tokens to each entry as `clues`. Null features produce no token."""

    def build_pattern_expr(value_expr: str) -> str:
        for regex, replacement in (
            (r"\p{Lu}+", "A"),
            (r"[\p{Ll}\p{Lo}]+", "a"),
            (r"\d+", "9"),
            ("(?: a){2,}+", " a a"),
        ):
            value_expr = f"regexp_replace({value_expr}, r'{regex}', '{replacement}')"
        return value_expr

    base_type = "substring_index(lower(data_type), '(', 1)"
    feature_exprs = {
        "type": base_type,
        "last word": "try_element_at(name_words, -1)",
        "least": build_pattern_expr("min_value"),
        "greatest": build_pattern_expr("max_value"),
        "length": "round(2 * log2(nullif(greatest(max_length, 0), 0)))",
        "categories": "least(array_size(categories), 3)",
        "distinct": f"concat({base_type}, floor(4 * try_divide(distinct_count, try_subtract(row_count, null_count))))",
        "first": "if(ordinal = 1, '', NULL)",
    }
    feature_tokens = ", ".join(
        f"concat('{name} ', {expr})" for name, expr in feature_exprs.items()
    )
    tokens_expr = f"""concat(array_compact(array({feature_tokens})),
        transform(name_words, word -> concat('name ', word)), transform(text_words, word -> concat('text ', word)))"""
    return tokenize_column_metadata(entries_df).withColumn("clues", F.expr(tokens_expr))
