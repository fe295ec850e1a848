"""Model tables, splits, encoding, training, cross-validation, persistence and evaluation.

Two tree ensembles learn from four features (origin code, destination code,
English country name, days until departure): a regressor for the expected
premium (normalized_mean_savings) and a classifier for the usually-cheapest
country (mode_cheapest_location_journey, which can be the sentinel). Spark ML has
no extremely-randomized trees, so both are random forests with the same sizes.
Categorical features are imputed with their mode and indexed by frequency; the
fitted preprocessing is saved with each model so scoring applies the same steps.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Imputer, IndexToString, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.wrapper import JavaModel, JavaWrapper
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.operators import metrics as M
from farelens.operators.quotes import QUOTE_KEY
from farelens.plans import features as FE
from farelens.session import ensure_checkpoint_dir, fresh_work_path, path_exists, work_path
from farelens.sources.tables import Tables

CATEGORICAL = ["departure_airport_code", "destination_airport_code", "country"]
NUMERIC = "days_until_departure"
REG_TARGET = "normalized_mean_savings"
CLS_TARGET = "mode_cheapest_location_journey"
SEED = 123
TEST_SHARE = 0.3
FOLDS = 10
RANK_RANGES = 4096
PART_ROWS = 250_000
TREES_AT_ONCE = 25

MODEL_TABLE_COLUMNS = QUOTE_KEY + [
    "departure_airport_code", "destination_airport_code", "country", "days_until_departure",
    REG_TARGET, CLS_TARGET,
]


@dataclass
class ForestSettings:
    """Tree ensemble sizes; defaults are the regressor's."""

    num_trees: int = 250
    max_depth: int = 8
    min_instances_per_node: int = 1
    bootstrap: bool = True
    feature_subset: str = "sqrt"
    seed: int = SEED
    extra: dict = field(default_factory=dict)


REGRESSOR = ForestSettings()
CLASSIFIER = ForestSettings(max_depth=9, min_instances_per_node=4, bootstrap=False)


def translate_labels(df: DataFrame, label_maps: DataFrame, column: str, out: str, map_name: str = "reverse_country_mapper") -> DataFrame:
    """Map a column through one label dictionary (exact match); a miss passes unchanged."""
    m = (
        label_maps.where(F.col("map_name") == map_name)
        .select(F.col("key").alias("_k"), F.col("value").alias("_v"))
        .dropDuplicates(["_k"])
    )
    j = df.join(m, df[column] == m["_k"], "left")
    return j.withColumn(out, F.coalesce(F.col("_v"), F.col(column))).drop("_k", "_v")


def model_table(features: DataFrame, label_maps: DataFrame) -> DataFrame:
    """The four model features and both targets per feature row, country in English."""
    t = translate_labels(features, label_maps, "detected_country", "country")
    return t.select(*MODEL_TABLE_COLUMNS)


def default_model_dir(spark: SparkSession, root: str) -> str:
    """Model folder for the tables under ``root``, inside the shared work folder."""
    import hashlib

    return work_path(spark, "models", hashlib.sha1(root.encode()).hexdigest()[:12])


def model_table_from_root(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return model_table(FE.build_features(spark, root), t.label_maps)


def unit_hash(unit: str, seed: int) -> F.Column:
    """Uniform value in [0, 1) from the unit's key and the seed."""
    cols = QUOTE_KEY if unit == "row" else ["departure_airport_code", "destination_airport_code"]
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (F.pmod(h, F.lit(1 << 40)).cast("double") / float(1 << 40))


def with_label_ranks(rows: DataFrame, label: str, value: str, ranges: int = RANK_RANGES) -> DataFrame:
    """Add each row's exact rank by ``value`` (in [0, 1)) within its label, and the label's size: ``_rank, _n``.

    Each label is cut into ranges of ``value``: their counts place a range, and only the rows within
    one are sorted. So no label is sorted in one task. Null is a label too.
    """
    rows = rows.withColumn("_range", F.floor(F.col(value) * ranges))
    counts = rows.groupBy(F.col(label).alias("_label"), F.col("_range").alias("_at")).count()
    whole = Window.partitionBy("_label")
    before = whole.orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("_label", "_at", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"), F.sum("count").over(whole).alias("_n"))
    within = F.rank().over(Window.partitionBy(label, "_range").orderBy(value))
    placed = rows.withColumn("_within", within).join(counts, F.col(label).eqNullSafe(F.col("_label")) & (F.col("_range") == F.col("_at")))
    return placed.withColumn("_rank", F.col("_before") + F.col("_within")).drop("_range", "_label", "_at", "_before", "_within")


def split_train_test(
    mt: DataFrame, seed: int = SEED, unit: str = "row", test_share: float = TEST_SHARE,
    folds: int = FOLDS, stratify: str = CLS_TARGET,
) -> DataFrame:
    """Add split ('train'/'test') and fold (0..folds-1 for train rows).

    With unit 'row', the rows of each label of ``stratify`` are ranked by a hash of their key and the
    seed; the first ``test_share`` of them are the test rows, the next ones the folds. With unit
    'route' the hash alone decides, so a route stays on one side and the shares hold only roughly.
    Neither depends on the order or the partitioning of the rows.
    """
    if unit not in ("row", "route"):
        raise ValueError("unit must be 'row' or 'route'")
    rows = mt.withColumn("_u", unit_hash(unit, seed))
    if unit == "row":
        rows = with_label_ranks(rows, stratify, "_u")
        cut = F.round(F.col("_n") * test_share)
        test = F.col("_rank") <= cut
        place = (F.col("_rank") - 1 - cut) / F.greatest(F.col("_n") - cut, F.lit(1))
    else:
        rows = rows.withColumns({"_rank": F.lit(0), "_n": F.lit(0)})
        test = F.col("_u") < test_share
        place = (F.col("_u") - test_share) / (1 - test_share)
    # Small labels would all begin with fold 0, so each label starts at a fold of its own.
    first = F.pmod(F.xxhash64(F.lit(seed), F.col(stratify)), F.lit(folds)) if unit == "row" else F.lit(0)
    fold = F.pmod(F.least(F.floor(place * folds), F.lit(folds - 1)) + first, F.lit(folds))
    return rows.withColumns(
        {"split": F.when(test, "test").otherwise("train"), "fold": F.when(~test, fold).cast("int")}
    ).drop("_u", "_rank", "_n")


def _mode_value(df: DataFrame, c: str) -> str | None:
    """Most frequent non-null value (smallest on ties): one scalar for the preprocessing."""
    r = (
        df.where(F.col(c).isNotNull())
        .groupBy(c).count()
        .orderBy(F.desc("count"), F.asc(c))
        .limit(1)
        .collect()
    )
    return r[0][0] if r else None


def _sql_literal(v: str | None) -> str:
    if v is None:
        return "CAST(NULL AS STRING)"
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def preprocessing(df: DataFrame) -> list:
    """Fitted-on-``df`` stages: mode fill, frequency indexing, mean imputation, assembly."""
    fills = {c: _mode_value(df, c) for c in CATEGORICAL}
    fill_sql = ", ".join(f"coalesce({c}, {_sql_literal(v)}) AS {c}_filled" for c, v in fills.items())
    return [
        SQLTransformer(statement=f"SELECT *, {fill_sql}, CAST({NUMERIC} AS DOUBLE) AS days_raw FROM __THIS__"),
        StringIndexer(
            inputCols=[f"{c}_filled" for c in CATEGORICAL],
            outputCols=[f"{c}_idx" for c in CATEGORICAL],
            handleInvalid="keep",
            stringOrderType="frequencyDesc",
        ),
        Imputer(inputCols=["days_raw"], outputCols=["days_filled"], strategy="mean"),
        VectorAssembler(inputCols=[f"{c}_idx" for c in CATEGORICAL] + ["days_filled"], outputCol="features"),
    ]


def encode_features(mt: DataFrame) -> DataFrame:
    """Imputed and indexed features, with preprocessing fitted on all rows of ``mt``."""
    model = Pipeline(stages=preprocessing(mt)).fit(mt)
    out = model.transform(mt)
    return out.select(
        *QUOTE_KEY,
        F.col("departure_airport_code_idx").cast("int").alias("departure_idx"),
        F.col("destination_airport_code_idx").cast("int").alias("destination_idx"),
        F.col("country_idx").cast("int").alias("country_idx"),
        "days_filled",
    )


def _max_bins(df: DataFrame) -> int:
    n = df.agg(*[F.count_distinct(c).alias(c) for c in CATEGORICAL]).first()
    return max(32, max(n) + 2)


def regressor_pipeline(train: DataFrame, s: ForestSettings = REGRESSOR) -> Pipeline:
    rf = RandomForestRegressor(
        featuresCol="features", labelCol=REG_TARGET, predictionCol="prediction",
        numTrees=s.num_trees, maxDepth=s.max_depth, minInstancesPerNode=s.min_instances_per_node,
        bootstrap=s.bootstrap, featureSubsetStrategy=s.feature_subset, seed=s.seed,
        maxBins=_max_bins(train), **s.extra,
    )
    return Pipeline(stages=preprocessing(train) + [rf])


def classifier_pipeline(train: DataFrame, s: ForestSettings = CLASSIFIER) -> Pipeline:
    label_idx = StringIndexer(inputCol=CLS_TARGET, outputCol="label_idx", stringOrderType="alphabetAsc")
    rf = RandomForestClassifier(
        featuresCol="features", labelCol="label_idx", predictionCol="prediction_idx",
        probabilityCol="probability", rawPredictionCol="raw",
        numTrees=s.num_trees, maxDepth=s.max_depth, minInstancesPerNode=s.min_instances_per_node,
        bootstrap=s.bootstrap, featureSubsetStrategy=s.feature_subset, seed=s.seed,
        maxBins=_max_bins(train), **s.extra,
    )
    return Pipeline(stages=preprocessing(train) + [label_idx, rf])


def _joined_forest(spark: SparkSession, forest: RandomForestRegressor | RandomForestClassifier, fitted: list) -> JavaModel:
    """One model with the trees of all ``fitted`` forests, as ``forest`` itself would have returned it.

    Spark has no public way to join forests, so this calls the constructor that its own ``fit`` uses.
    """
    first, spark_ml = fitted[0], spark._jvm.org.apache.spark.ml
    if isinstance(forest, RandomForestClassifier):
        tree_class, model_class = spark_ml.classification.DecisionTreeClassificationModel, spark_ml.classification.RandomForestClassificationModel
        sizes = [first.numFeatures, first.numClasses]
    else:
        tree_class, model_class = spark_ml.regression.DecisionTreeRegressionModel, spark_ml.regression.RandomForestRegressionModel
        sizes = [first.numFeatures]
    trees = JavaWrapper._new_java_array([tree._java_obj for part in fitted for tree in part.trees], tree_class)
    joined = model_class(first.uid, trees, *sizes)
    model = forest._copyValues(forest._create_model(joined))
    model._transfer_params_to_java()  # with the number of trees, by which predictions are divided
    return model


def _fit_forest(forest: RandomForestRegressor | RandomForestClassifier, rows: DataFrame) -> JavaModel:
    """Fit ``TREES_AT_ONCE`` trees in each of several fits that run side by side.

    At every tree level, each part of the rows sends statistics of all open nodes. With few parts and
    the cores shared out by trees, far fewer of these are made and merged than with a part for each core.
    """
    n = forest.getNumTrees()
    if n <= TREES_AT_ONCE:
        return forest.fit(rows)
    starts = range(0, n, TREES_AT_ONCE)

    def fit(start: int) -> JavaModel:
        return forest.copy().setNumTrees(min(TREES_AT_ONCE, n - start)).setSeed(forest.getSeed() + start).fit(rows)

    with ThreadPoolExecutor(max_workers=len(starts)) as pool:
        return _joined_forest(rows.sparkSession, forest, list(pool.map(fit, starts)))


def _fit(pipeline: Pipeline, train: DataFrame, s: ForestSettings) -> list:
    """Fitted stages of a pipeline that ends with a forest.

    Rows with equal features always go the same way through a tree. So the forest gets them once, with
    their number as weight: for each label, or with their mean target, which leaves every split and
    leaf value as it is. Leaf sizes are measured in this weight. Bootstrap draws these rows as a whole:
    quotes of one journey seen from one country share their target and aren't independent samples.
    Rows are sorted, since neighbours then mostly update the same nodes, in parts of ``PART_ROWS``.
    """
    *steps, forest = pipeline.getStages()
    prepared = Pipeline(stages=steps).fit(train)
    numeric = forest.getLabelCol() == REG_TARGET
    target, features = REG_TARGET if numeric else CLS_TARGET, [*CATEGORICAL, NUMERIC]
    rows, columns = train.select(*features, target), ["features", forest.getLabelCol()]
    n = size = train.count()
    if n >= 2 * s.min_instances_per_node:
        copies = F.count(F.lit(1)).cast("double").alias("copies")
        counted = rows.groupBy(*features).agg(F.avg(target).alias(target), copies) if numeric else rows.groupBy(*rows.columns).agg(copies)
        distinct = counted.count()
        if distinct >= forest.getMaxBins():  # Spark allows no more bins than rows, so fewer are sent as they are
            rows, size, columns = counted, distinct, [*columns, "copies"]
            forest = forest.copy().setWeightCol("copies").setMinInstancesPerNode(1)
            forest = forest.setMinWeightFractionPerNode((s.min_instances_per_node - 0.5) / n)
    parts = prepared.transform(rows).repartition(1 + size // PART_ROWS).sortWithinPartitions(*features, target)
    encoded = parts.select(*columns).cache()
    try:
        return [*prepared.stages, _fit_forest(forest, encoded)]
    finally:
        encoded.unpersist()


def fit_regressor(train: DataFrame, s: ForestSettings = REGRESSOR) -> PipelineModel:
    t = train.where(F.col(REG_TARGET).isNotNull())
    return PipelineModel(stages=_fit(regressor_pipeline(t, s), t, s))


def fit_classifier(train: DataFrame, s: ForestSettings = CLASSIFIER) -> PipelineModel:
    t = train.where(F.col(CLS_TARGET).isNotNull())
    stages = _fit(classifier_pipeline(t, s), t, s)
    labels = stages[-2].labels
    return PipelineModel(stages=[*stages, IndexToString(inputCol="prediction_idx", outputCol="prediction", labels=labels)])


def predict_regressor(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df)


def predict_classifier(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Predicted label (never an index) and its probability."""
    out = model.transform(df)
    probs = vector_to_array("probability")
    return out.withColumn("probability_of_prediction", F.get(probs, F.col("prediction_idx").cast("int")))


def materialized_model_table(spark: SparkSession, root: str) -> DataFrame:
    """The model table written once to the checkpoint folder.

    Fitting runs many jobs over the same rows (mode values, indexers, every tree
    level); reading a checkpoint avoids recomputing the feature table for each.
    """
    ensure_checkpoint_dir(spark)
    return model_table_from_root(spark, root).checkpoint(eager=True)


def _model_rows(spark: SparkSession, root: str) -> DataFrame:
    return split_train_test(materialized_model_table(spark, root))


def train_regressor(spark: SparkSession, root: str, settings: ForestSettings = REGRESSOR) -> DataFrame:
    """Fit on train rows, predict the held-out rows with a non-null target."""
    rows = _model_rows(spark, root).cache()
    model = fit_regressor(rows.where(F.col("split") == "train"), settings)
    test = rows.where((F.col("split") == "test") & F.col(REG_TARGET).isNotNull())
    return predict_regressor(model, test).select(*QUOTE_KEY, "prediction")


def train_classifier(spark: SparkSession, root: str, settings: ForestSettings = CLASSIFIER) -> DataFrame:
    rows = _model_rows(spark, root).cache()
    model = fit_classifier(rows.where(F.col("split") == "train"), settings)
    test = rows.where((F.col("split") == "test") & F.col(CLS_TARGET).isNotNull())
    return predict_classifier(model, test).select(
        *QUOTE_KEY, "prediction", F.col("probability_of_prediction").alias("probability")
    )


def cross_validate(spark: SparkSession, root: str, folds: int = FOLDS,
                   regressor: ForestSettings = REGRESSOR, classifier: ForestSettings = CLASSIFIER) -> DataFrame:
    """k-fold scores of both fixed settings on the train rows: mae and accuracy per fold, and their mean."""
    rows = _model_rows(spark, root).where(F.col("split") == "train")
    return _cross_validate_rows(rows, folds, regressor, classifier)


MODEL_SPLIT_COLUMNS = MODEL_TABLE_COLUMNS + ["split"]


def split_train_test_job(spark: SparkSession, root: str, seed: int = SEED, unit: str = "row") -> DataFrame:
    """Split and fold of every model table row."""
    return split_train_test(materialized_model_table(spark, root), seed=seed, unit=unit).select(*QUOTE_KEY, "split", "fold")


def encode_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Encoded model features of every model table row."""
    return encode_features(materialized_model_table(spark, root))


def build_model_tables(spark: SparkSession, root: str, out_dir: str | None = None, seed: int = SEED) -> DataFrame:
    """All feature batches as one model table with a stratified 70/30 split column.

    The train and test rows are written to ``out_dir``/tables, partitioned by split, which training
    and evaluation read; without ``out_dir``, to a new work folder.
    """
    out_dir = out_dir or fresh_work_path(spark, "model-tables")
    mt = split_train_test(materialized_model_table(spark, root), seed=seed).select(*MODEL_SPLIT_COLUMNS)
    mt.write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/tables")
    return spark.read.schema(mt.schema).parquet(f"{out_dir}/tables").select(*MODEL_SPLIT_COLUMNS)


def _model_paths(model_dir: str) -> dict[str, str]:
    return {
        "regressor": f"{model_dir}/regressor",
        "classifier": f"{model_dir}/classifier",
        "tables": f"{model_dir}/tables",
    }


def _baseline_label(train: DataFrame) -> str | None:
    return _mode_value(train, CLS_TARGET)


def train_models(
    spark: SparkSession, root: str, model_dir: str | None = None, cv_folds: int = FOLDS,
    regressor: ForestSettings = REGRESSOR, classifier: ForestSettings = CLASSIFIER,
) -> DataFrame:
    """Cross-validate, fit both models on all train rows, score the test rows against
    constant baselines, and save both fitted pipelines (overwriting) under ``model_dir``.
    """
    model_dir = model_dir or default_model_dir(spark, root)
    paths = _model_paths(model_dir)
    tables = build_model_tables(spark, root, model_dir)
    train = tables.where(F.col("split") == "train").cache()
    test = tables.where(F.col("split") == "test")
    if cv_folds:
        # Another seed than the hold-out split's, whose hashes leave some folds without train rows.
        cv = split_train_test(train.drop("split"), seed=SEED + 1, folds=cv_folds, test_share=0.0)
        _cross_validate_rows(cv, cv_folds, regressor, classifier).write.mode("overwrite").parquet(f"{model_dir}/cv_scores")
    reg = fit_regressor(train, regressor)
    cls = fit_classifier(train, classifier)
    reg.write().overwrite().save(paths["regressor"])
    cls.write().overwrite().save(paths["classifier"])

    rtrain = train.where(F.col(REG_TARGET).isNotNull())
    ctrain = train.where(F.col(CLS_TARGET).isNotNull())
    mean_y = rtrain.agg(F.avg(REG_TARGET)).first()[0]
    top = _baseline_label(ctrain)
    rtest = predict_regressor(reg, test.where(F.col(REG_TARGET).isNotNull()))
    ctest = predict_classifier(cls, test.where(F.col(CLS_TARGET).isNotNull()))
    r = rtest.agg(
        F.avg(F.abs(F.col(REG_TARGET) - F.col("prediction"))).alias("value"),
        F.avg(F.abs(F.col(REG_TARGET) - F.lit(mean_y))).alias("baseline"),
        F.count(F.lit(1)).alias("n_test"),
    ).select(F.lit("regressor").alias("model"), F.lit("mae").alias("metric"), "value", "baseline",
             F.lit(rtrain.count()).alias("n_train"), "n_test")
    c = ctest.agg(
        F.avg((F.col(CLS_TARGET) == F.col("prediction")).cast("double")).alias("value"),
        F.avg((F.col(CLS_TARGET) == F.lit(top)).cast("double")).alias("baseline"),
        F.count(F.lit(1)).alias("n_test"),
    ).select(F.lit("classifier").alias("model"), F.lit("accuracy").alias("metric"), "value", "baseline",
             F.lit(ctrain.count()).alias("n_train"), "n_test")
    result = r.unionByName(c)
    result.write.mode("overwrite").parquet(f"{model_dir}/quality")
    train.unpersist()
    return spark.read.parquet(f"{model_dir}/quality").select(
        "model", "metric", "value", "baseline", F.col("n_train").cast("bigint"), F.col("n_test").cast("bigint")
    )


def _cross_validate_rows(
    rows: DataFrame, folds: int, regressor: ForestSettings, classifier: ForestSettings, parallelism: int = 4
) -> DataFrame:
    spark = rows.sparkSession
    rows = rows.cache()

    def score(k: int) -> list[tuple]:
        fit_rows, held = rows.where(F.col("fold") != k), rows.where(F.col("fold") == k)
        reg = fit_regressor(fit_rows, regressor)
        r = predict_regressor(reg, held.where(F.col(REG_TARGET).isNotNull())).agg(
            F.avg(F.abs(F.col(REG_TARGET) - F.col("prediction"))).alias("value"), F.count(F.lit(1)).alias("n")
        ).first()
        cls = fit_classifier(fit_rows, classifier)
        c = predict_classifier(cls, held.where(F.col(CLS_TARGET).isNotNull())).agg(
            F.avg((F.col(CLS_TARGET) == F.col("prediction")).cast("double")).alias("value"), F.count(F.lit(1)).alias("n")
        ).first()
        return [("regressor", k, "mae", r["value"], r["n"]), ("classifier", k, "accuracy", c["value"], c["n"])]

    # Folds are independent Spark jobs; submitting a few at once keeps the executors busy
    # while each forest's level-by-level jobs wait on one another.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        out = [row for rows_k in pool.map(score, range(folds)) for row in rows_k]
    rows.unpersist()
    scores = spark.createDataFrame(out, "model string, fold int, metric string, value double, n bigint")
    means = scores.groupBy("model", "metric").agg(F.avg("value").alias("value"), F.sum("n").alias("n")).select(
        "model", F.lit(None).cast("int").alias("fold"), "metric", "value", "n"
    )
    return scores.unionByName(means)


def load_models(spark: SparkSession, root: str, model_dir: str | None = None) -> tuple[PipelineModel, PipelineModel]:
    """Load both saved models, training and saving them first if absent."""
    model_dir = model_dir or default_model_dir(spark, root)
    paths = _model_paths(model_dir)
    if not all(path_exists(spark, paths[model]) for model in ("regressor", "classifier")):
        train_models(spark, root, model_dir, cv_folds=0)
    return PipelineModel.load(paths["regressor"]), PipelineModel.load(paths["classifier"])


def _class_score_counts(scored: DataFrame, labels: list[str]) -> DataFrame:
    """(label, score, pos, neg) counts from per-row class probabilities (one entry per label)."""
    probs = vector_to_array("probability")
    lab = F.array(*[F.lit(x) for x in labels])
    e = scored.select(F.col(CLS_TARGET).alias("y"), F.posexplode(probs).alias("i", "score")).withColumn(
        "label", F.get(lab, F.col("i"))
    )
    return e.groupBy("label", "score").agg(
        F.sum(F.when(F.col("y") == F.col("label"), 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("y") != F.col("label"), 1).otherwise(0)).alias("neg"),
    )


def evaluate_models(spark: SparkSession, root: str, model_dir: str | None = None, predictions_dir: str | None = None) -> DataFrame:
    """Score the saved test table with the saved models; one row per (model, metric).

    With ``predictions_dir``, the per-row predictions are written there too.
    """
    model_dir = model_dir or default_model_dir(spark, root)
    reg, cls = load_models(spark, root, model_dir)
    test = spark.read.parquet(_model_paths(model_dir)["tables"]).where(F.col("split") == "test")
    rp = predict_regressor(reg, test.where(F.col(REG_TARGET).isNotNull()))
    cp = predict_classifier(cls, test.where(F.col(CLS_TARGET).isNotNull()))
    if predictions_dir:
        rp.select(*QUOTE_KEY, REG_TARGET, "prediction").write.mode("overwrite").parquet(f"{predictions_dir}/regressor")
        cp.select(*QUOTE_KEY, CLS_TARGET, "prediction", F.col("probability_of_prediction").alias("probability")).write.mode(
            "overwrite").parquet(f"{predictions_dir}/classifier")
    labels = cls.stages[-3].labels
    rm = M.regression_metrics(rp.select(F.col(REG_TARGET).alias("y"), F.col("prediction").alias("p")))
    cm = M.classification_metrics(
        cp.select(F.col(CLS_TARGET).alias("y"), F.col("prediction").alias("p")), _class_score_counts(cp, labels)
    )
    return rm.select(F.lit("regressor").alias("model"), "*").unionByName(cm.select(F.lit("classifier").alias("model"), "*"))


def persist_models(
    spark: SparkSession, root: str, model_dir: str | None = None,
    regressor: ForestSettings = REGRESSOR, classifier: ForestSettings = CLASSIFIER,
) -> DataFrame:
    """Fit both models, save them, and compare their test predictions with those of a new session.

    The new session shares nothing with this one but the saved models and the saved test rows.
    """
    model_dir = model_dir or default_model_dir(spark, root)
    rows = _model_rows(spark, root).cache()
    train = rows.where(F.col("split") == "train")
    models = {"regressor": (fit_regressor(train, regressor), REG_TARGET), "classifier": (fit_classifier(train, classifier), CLS_TARGET)}
    rows.where(F.col("split") == "test").write.mode("overwrite").parquet(f"{model_dir}/persist_rows")
    other = spark.newSession()
    compared = []
    for name, (model, target) in models.items():
        model.write().overwrite().save(f"{model_dir}/persist_{name}")
        scores = {}
        for when, session, scorer in (("before", spark, model), ("after", other, PipelineModel.load(f"{model_dir}/persist_{name}"))):
            test = session.read.parquet(f"{model_dir}/persist_rows").where(F.col(target).isNotNull())
            scored = scorer.transform(test).select(*QUOTE_KEY, F.col("prediction").cast("string").alias(when))
            scored.write.mode("overwrite").parquet(f"{model_dir}/persist_scores/{name}/{when}")
            scores[when] = spark.read.schema(scored.schema).parquet(f"{model_dir}/persist_scores/{name}/{when}")
        before, after = scores["before"], scores["after"]
        joined = before.join(after, [before[k].eqNullSafe(after[k]) for k in QUOTE_KEY])
        compared.append(joined.select(F.lit(name).alias("model"), *[before[k] for k in QUOTE_KEY], "before", "after"))
    rows.unpersist()
    return compared[0].unionByName(compared[1])


def _route_standins(spark: SparkSession, root: str) -> DataFrame:
    return materialized_model_table(spark, root)


def evaluate_regressor(spark: SparkSession, root: str) -> DataFrame:
    """Regression metrics of a stand-in predictor: the mean target of the row's route."""
    mt = _route_standins(spark, root).where(F.col(REG_TARGET).isNotNull())
    route = ["departure_airport_code", "destination_airport_code"]
    means = mt.groupBy(*route).agg(F.avg(REG_TARGET).alias("p"))
    scored = mt.join(means, [mt[c].eqNullSafe(means[c]) for c in route]).select(F.col(REG_TARGET).alias("y"), "p")
    return M.regression_metrics(scored)


def evaluate_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Classification metrics of a stand-in predictor: the route's label shares and majority."""
    mt = _route_standins(spark, root).where(F.col(CLS_TARGET).isNotNull())
    route = ["departure_airport_code", "destination_airport_code"]
    lc = mt.groupBy(*route, CLS_TARGET).agg(F.count(F.lit(1)).alias("c"))
    rn = lc.groupBy(*route).agg(
        F.sum("c").alias("n_r"),
        F.min(F.struct((-F.col("c")).alias("nc"), F.col(CLS_TARGET).alias("l")))["l"].alias("p"),
    )
    scored = mt.join(rn, [mt[c].eqNullSafe(rn[c]) for c in route]).select(F.col(CLS_TARGET).alias("y"), "p")
    # AUC counts: on a route where a label occurs, every row scores the label's share
    # there; on every other row the label scores 0 and is a negative.
    present = lc.join(rn, [lc[c].eqNullSafe(rn[c]) for c in route]).select(
        F.col(CLS_TARGET).alias("label"), (F.col("c") / F.col("n_r")).alias("score"),
        F.col("c").alias("pos"), (F.col("n_r") - F.col("c")).alias("neg"),
    )
    total = mt.count()
    absent = present.groupBy("label").agg((F.lit(total) - F.sum(F.col("pos") + F.col("neg"))).alias("neg")).select(
        "label", F.lit(0.0).alias("score"), F.lit(0).cast("bigint").alias("pos"), "neg"
    ).where(F.col("neg") > 0)
    counts = present.unionByName(absent).groupBy("label", "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    return M.classification_metrics(scored, counts)
