"""Supervised model jobs on the labelled LIBSVM samples.

Trainers are stock ``pyspark.ml`` estimators; this module prepares their
input from sample_lines, fixes the settings each job uses, and turns fitted
models into DataFrames (coefficients, importances, tree nodes, metrics).
Training input is persisted for the length of a fit, since every solver
iteration rescans it, and released afterwards. Fitted models are kept per
application and data folder so that jobs which share a model fit it once.
"""

from __future__ import annotations

import os
from multiprocessing.pool import ThreadPool

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier,
                                       LogisticRegression, LogisticRegressionModel,
                                       RandomForestClassifier)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IndexToString, StringIndexer, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ..operators import metrics
from ..operators.shapley import Ensemble, explain_scores
from ..session import matching_names, memoized, new_work_dir
from ..sources.libsvm import feature_count, read_vectors, write_vectors
from .evaluation import read_samples as valid_samples

# Least feature counts of the sample data sets (file indices 1..N); vectors grow with the data.
SPAM_FEATURES = 300
REGRESS_FEATURES = 10
GRADE_FEATURES = 40
SPLIT_SEED = 7
FITS_AT_ONCE = 4         # models of one tuning job that are fitted side by side
MODEL_SEED = 1


def samples(spark: SparkSession, data_dir: str, dataset: str, num_features: int) -> DataFrame:
    """``sample_id, label, features`` of the valid rows of one data set.

    Parsed once per application, folder and data set, and written under the
    shared root: every fit, score and check then reads the vectors instead of
    parsing the lines again, and a lost executor re-reads files rather than
    re-running the parse.
    """
    def build():
        parsed = valid_samples(spark, data_dir, dataset)
        path = new_work_dir(spark, f"samples-{dataset}")
        write_vectors(parsed, feature_count(parsed, num_features), path, "sample_id", "label")
        return path
    return read_vectors(spark, memoized(spark, ("samples", data_dir, dataset, num_features), build))


class persisted:
    """Context manager that persists a DataFrame while models are fitted on it."""

    def __init__(self, df: DataFrame):
        self.df = df

    def __enter__(self) -> DataFrame:
        return self.df.persist(StorageLevel.MEMORY_AND_DISK)

    def __exit__(self, *exc) -> None:
        self.df.unpersist()


def split_column(key: str = "sample_id", seed: int = SPLIT_SEED, train_share: float = 0.7):
    """'train' or 'test' from a hash of (seed, key): independent of partitioning."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_000)) / 1_000_000.0
    return F.when(u < train_share, "train").otherwise("test")


def write_report(spark: SparkSession, name: str, **tables: DataFrame) -> str:
    """Write a job's report tables as Parquet, one folder for each, and return the folder that holds them."""
    root = new_work_dir(spark, name)
    for part, table in tables.items():
        table.write.parquet(os.path.join(root, part))
    print(f"{name}: {', '.join(tables)} written to {root}")
    return root


def _objectives(spark: SparkSession, history: list) -> DataFrame:
    """``iteration, objective`` of a fit."""
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)], "iteration int, objective double")


# ---------------------------------------------------------------- linear regression

def linear_model(spark: SparkSession, data_dir: str):
    """(model, objective history, path of the saved model) of the regression fit."""
    def fit():
        lr = LinearRegression(maxIter=100, regParam=0.1, elasticNetParam=0.5,
                              standardization=True, fitIntercept=True, tol=1e-6)
        with persisted(samples(spark, data_dir, "regress", REGRESS_FEATURES)) as train:
            model = lr.fit(train)
        history = list(model.summary.objectiveHistory)
        path = new_work_dir(spark, "linear-model")
        model.write().overwrite().save(path)
        return model, history, path
    return memoized(spark, ("linear", data_dir), fit)


def linear_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction of the fitted linear model for every regression sample."""
    model, _, _ = linear_model(spark, data_dir)
    scored = model.transform(samples(spark, data_dir, "regress", REGRESS_FEATURES))
    return scored.select("sample_id", "label", "prediction")


def linear_regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients, fit history and training error of the elastic-net fit.

    Writes the objective of each iteration and the residual of each sample as tables, and
    checks that the saved model, reloaded, predicts the same.
    """
    model, history, path = linear_model(spark, data_dir)
    scored = linear_predict(spark, data_dir)
    write_report(spark, "linear-report", objectives=_objectives(spark, history),
                 residuals=linear_residuals(spark, data_dir))
    reloaded = LinearRegressionModel.load(path).transform(
        samples(spark, data_dir, "regress", REGRESS_FEATURES))
    diff = scored.join(reloaded.select("sample_id", F.col("prediction").alias("p2")), "sample_id") \
        .where(F.col("prediction") != F.col("p2")).count()
    if diff:
        raise AssertionError(f"reloaded linear model differs on {diff} samples")
    m = metrics.regression_metrics(scored)
    return m.select(
        F.lit(float(model.intercept)).alias("intercept"),
        F.array(*[F.lit(float(c)) for c in model.coefficients.toArray()]).alias("coefficients"),
        F.lit(len(history)).alias("iterations"),
        F.lit(float(min(history)) if history else None).cast("double").alias("final_objective"),
        "rmse", "r2")


def linear_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual of every regression sample under the fitted model."""
    return metrics.residuals(linear_predict(spark, data_dir), "sample_id")


# ---------------------------------------------------------------- logistic regression

def _logistic(family: str) -> LogisticRegression:
    return LogisticRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8,
                              standardization=True, fitIntercept=True, family=family)


def logistic_model(spark: SparkSession, data_dir: str):
    """(binary model, objective history, saved path) of the spam fit."""
    def fit():
        with persisted(samples(spark, data_dir, "spam", SPAM_FEATURES)) as train:
            model = _logistic("binomial").fit(train)
        history = list(model.summary.objectiveHistory)
        path = new_work_dir(spark, "logistic-model")
        model.write().overwrite().save(path)
        return model, history, path
    return memoized(spark, ("logistic", data_dir), fit)


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and 300 coefficients of the binary spam model."""
    model, _, _ = logistic_model(spark, data_dir)
    return spark.range(1).select(
        F.lit(float(model.intercept)).alias("intercept"),
        F.array(*[F.lit(float(c)) for c in model.coefficients.toArray()]).alias("coefficients"))


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objective per iteration of the binary spam fit."""
    _, history, _ = logistic_model(spark, data_dir)
    return _objectives(spark, history)


def logistic_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and positive-class probability of every spam sample (threshold 0.5)."""
    model, _, _ = logistic_model(spark, data_dir)
    scored = model.transform(samples(spark, data_dir, "spam", SPAM_FEATURES))
    return scored.select("sample_id", "prediction",
                         vector_to_array("probability")[1].alias("probability"))


def logistic_multinomial_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One intercept and 40 coefficients per class of the softmax grade model."""
    data = samples(spark, data_dir, "grade", GRADE_FEATURES)
    indexer = StringIndexer(inputCol="label", outputCol="label_index").fit(data)
    lr = _logistic("multinomial").setLabelCol("label_index")
    with persisted(indexer.transform(data)) as train:
        model = lr.fit(train)
    coef = model.coefficientMatrix.toArray()
    rows = [(i, float(model.interceptVector[i]), [float(x) for x in coef[i]])
            for i in range(coef.shape[0])]
    return spark.createDataFrame(rows, "class_index int, intercept double, coefficients array<double>")


def _f1_table(cum: DataFrame) -> DataFrame:
    return metrics._f1(cum).select("threshold", "tp", "fp", "f1")


def logistic_regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary fit, ROC and F1 evaluation, best threshold set on the model.

    Writes the objective of each iteration, the ROC curve and the F1 score of each threshold as
    tables. The softmax form is fitted on the same samples as well, and the saved
    binary model is reloaded and checked to predict the same.
    """
    model, history, path = logistic_model(spark, data_dir)
    data = samples(spark, data_dir, "spam", SPAM_FEATURES)
    with persisted(model.transform(data).select(
            "sample_id", "label", "prediction",
            vector_to_array("probability")[1].alias("score"))) as scored, \
            persisted(metrics.cumulative_counts(scored)) as cum:
        auc = metrics.roc_area_of(cum).first()["auc"]
        best = metrics.best_threshold_of(cum).first()
        write_report(spark, "logistic-report", objectives=_objectives(spark, history),
                     roc_curve=metrics.roc_curve_of(cum), f1_by_threshold=_f1_table(cum))
        reloaded = LogisticRegressionModel.read().session(spark.newSession()).load(path).transform(data).select(
            "sample_id", F.col("prediction").alias("p2"))
        diff = scored.join(reloaded, "sample_id").where(F.col("prediction") != F.col("p2")).count()
        if diff:
            raise AssertionError(f"reloaded logistic model differs on {diff} samples")
    with persisted(data) as train:
        _logistic("multinomial").fit(train)
    tuned = model.copy()
    model_threshold = best["model_threshold"] if best is not None else 0.5
    # A probability threshold outside [0, 1] selects all or none of the rows;
    # the model accepts only [0, 1], which selects the same rows.
    model_threshold = min(1.0, max(0.0, float(model_threshold)))
    tuned.setThreshold(model_threshold)
    positives = tuned.transform(data).where(F.col("prediction") == 1.0).count()
    return spark.createDataFrame(
        [(int(model.summary.totalIterations), auc,
          best["threshold"] if best else None, best["f1"] if best else None,
          float(model_threshold), int(positives))],
        "iterations int, auc double, best_threshold double, best_f1 double, "
        "model_threshold double, positives bigint")


def classifier_tuning(spark: SparkSession, data_dir: str, folds: int = 3, seed: int = SPLIT_SEED) -> DataFrame:
    """Cross-validated AUC of nine regularisation settings of the spam model, and the one chosen.

    A seeded hash puts each sample into a fold. A fold without both classes has no AUC and doesn't count. The
    best mean wins, with ties to the stronger regularisation; that setting is then fitted on all samples and saved.
    """
    lr = _logistic("binomial")
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.01, 0.1, 0.3]).addGrid(lr.elasticNetParam, [0.0, 0.5, 0.8]).build()
    evaluator = BinaryClassificationEvaluator(numBins=0)  # the exact curve
    areas = [[] for _ in grid]
    fold = F.pmod(F.xxhash64(F.lit(seed), "sample_id"), F.lit(folds))
    with persisted(samples(spark, data_dir, "spam", SPAM_FEATURES).withColumn("fold", fold)) as data:
        for k in range(folds):
            held_out = data.where(F.col("fold") == k)
            if held_out.agg(F.countDistinct("label")).first()[0] < 2:
                continue
            train = data.where(F.col("fold") != k)
            with ThreadPool(FITS_AT_ONCE) as pool:
                found = pool.map(lambda p: evaluator.evaluate(lr.fit(train, p).transform(held_out)), grid)
            for area, values in zip(found, areas):
                values.append(area)
        scores = [(p[lr.regParam], p[lr.elasticNetParam], sum(a) / len(a) if a else None) for p, a in zip(grid, areas)]
        best = max(range(len(grid)), key=lambda i: (scores[i][2] or 0.0, *scores[i][:2]))
        path = new_work_dir(spark, "tuned-model")
        lr.fit(data, grid[best]).write().save(path)
    print(f"tuned model saved to {path}")
    return spark.createDataFrame([(*s, i == best) for i, s in enumerate(scores)],
                                 "reg_param double, mixing double, mean_auc double, chosen boolean")


# ---------------------------------------------------------------- indexing and splits

def index_labels(spark: SparkSession, data_dir: str, dataset: str = "grade") -> DataFrame:
    """Label numbers by falling frequency (ties by label text) with counts."""
    parsed = valid_samples(spark, data_dir, dataset)
    model = StringIndexer(inputCol="label", outputCol="label_index").fit(parsed)
    counts = parsed.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    return model.transform(counts).select("label", "label_index", "n")


def index_features(spark: SparkSession, data_dir: str, dataset: str = "spam") -> DataFrame:
    """Features with at most four distinct values and the category of each value."""
    parsed = valid_samples(spark, data_dir, dataset)
    n = feature_count(parsed)
    if n <= 0:
        return spark.createDataFrame([], "feature int, value double, category int")
    path = new_work_dir(spark, "indexed-samples")
    write_vectors(parsed, n, path)
    data = read_vectors(spark, path)
    model = VectorIndexer(inputCol="features", outputCol="indexed", maxCategories=4).fit(data)
    rows = [(int(f), float(v), int(c)) for f, m in model.categoryMaps.items() for v, c in m.items()]
    return spark.createDataFrame(rows, "feature int, value double, category int")


def train_test_split(spark: SparkSession, data_dir: str, dataset: str = "spam",
                     seed: int = SPLIT_SEED) -> DataFrame:
    """'train' (probability 0.7) or 'test' for every valid sample, by a seeded hash."""
    parsed = valid_samples(spark, data_dir, dataset)
    return parsed.select("sample_id", split_column("sample_id", seed).alias("split"))


# ---------------------------------------------------------------- tree models

TREE_MODELS = ("tree", "forest", "boosted")


def _tree_estimator(kind: str):
    common = dict(labelCol="indexed_label", featuresCol="indexed_features",
                  maxDepth=5, maxBins=32)
    if kind == "tree":
        return DecisionTreeClassifier(impurity="gini", seed=MODEL_SEED, **common)
    if kind == "forest":
        return RandomForestClassifier(numTrees=10, impurity="gini", seed=MODEL_SEED, **common)
    return GBTClassifier(maxIter=10, stepSize=0.1, lossType="logistic", seed=MODEL_SEED, **common)


def tree_models(spark: SparkSession, data_dir: str):
    """Fitted pipelines (indexers, classifier, label decoder) per kind, with paths.

    The indexers are fitted on all samples before the split, so every test
    value has a category; the classifiers are fitted on the training split.
    """
    def fit():
        data = samples(spark, data_dir, "spam", SPAM_FEATURES)
        label_ix = StringIndexer(inputCol="label", outputCol="indexed_label").fit(data)
        feature_ix = VectorIndexer(inputCol="features", outputCol="indexed_features",
                                   maxCategories=4).fit(data)
        decoder = IndexToString(inputCol="prediction", outputCol="predicted_label",
                                labels=label_ix.labels)
        out = {}
        train = data.where(split_column() == "train")
        with persisted(feature_ix.transform(label_ix.transform(train)).drop("features")) as indexed:
            for kind in TREE_MODELS:
                model = PipelineModel([label_ix, feature_ix, _tree_estimator(kind).fit(indexed), decoder])
                path = new_work_dir(spark, f"{kind}-pipeline")
                model.write().overwrite().save(path)
                out[kind] = (model, path)
        return out, list(label_ix.labels)
    return memoized(spark, ("trees", data_dir), fit)


def _positive_index(labels: list) -> int:
    """Index of label 1.0 among the indexer's labels (-1 when absent)."""
    for i, lab in enumerate(labels):
        if float(lab) == 1.0:
            return i
    return -1


def _scored_trees(spark, data_dir, model, labels, rows: DataFrame) -> DataFrame:
    pos = _positive_index(labels)
    prob = vector_to_array("probability")[pos] if pos >= 0 else F.lit(0.0)
    return model.transform(rows).select(
        "sample_id", "label", "indexed_label", "prediction",
        F.col("predicted_label").cast("double").alias("predicted_label"),
        prob.alias("score"))


def tree_classifiers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-set accuracy, weighted metrics and curve areas of the three tree models.

    Prints the splits of the single tree.
    """
    models, labels = tree_models(spark, data_dir)
    print(models["tree"][0].stages[2].toDebugString)
    data = samples(spark, data_dir, "spam", SPAM_FEATURES).withColumn("split", split_column())
    test = data.where(F.col("split") == "test")
    rows = []
    for kind in TREE_MODELS:
        model, _ = models[kind]
        with persisted(_scored_trees(spark, data_dir, model, labels, test)) as scored:
            acc = metrics.accuracy(scored, "indexed_label", "prediction").first()
            wm = metrics.weighted_class_metrics(scored, "indexed_label", "prediction").first()
            binary = scored.select(F.when(F.col("label") == 1.0, 1).otherwise(0).alias("label"),
                                   "score")
            with persisted(metrics.cumulative_counts(binary)) as cum:
                roc = metrics.roc_area_of(cum).first()
                pr = metrics.pr_area_of(cum).first()
        rows.append((kind, acc["rows"], acc["accuracy"], acc["test_error"], wm["f1"],
                     wm["weighted_precision"], wm["weighted_recall"], roc["auc"], pr["auc_pr"]))
    return spark.createDataFrame(
        rows, "model string, test_rows bigint, accuracy double, test_error double, f1 double, "
              "weighted_precision double, weighted_recall double, auc_roc double, auc_pr double")


def _importances(spark: SparkSession, vec, n: int) -> DataFrame:
    arr = vec.toArray() if vec is not None else []
    rows = [(i, float(arr[i]) if i < len(arr) else 0.0) for i in range(max(n, len(arr)))]
    return spark.createDataFrame(rows, "feature int, importance double")


def decision_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    models, _ = tree_models(spark, data_dir)
    return _importances(spark, models["tree"][0].stages[2].featureImportances, SPAM_FEATURES)


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    models, _ = tree_models(spark, data_dir)
    return _importances(spark, models["forest"][0].stages[2].featureImportances, SPAM_FEATURES)


def gbt_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    models, _ = tree_models(spark, data_dir)
    return _importances(spark, models["boosted"][0].stages[2].featureImportances, SPAM_FEATURES)


def tree_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes of the single tree in pre-order, from the saved model's node table.

    A saved tree stores one row per node (id in pre-order, prediction, child
    ids and split). The table has at most 2^(depth+1) - 1 rows, so depths are
    computed from the parent links on the driver.
    """
    models, _ = tree_models(spark, data_dir)
    _, path = models["tree"]
    nodes = spark.read.parquet(os.path.join(path, "stages", _stage_dir(spark, path, 2), "data"))
    rows = nodes.select("id", "prediction", "leftChild", "rightChild",
                        "split.featureIndex", "split.leftCategoriesOrThreshold",
                        "split.numCategories").collect()
    depth = {0: 0}
    for r in sorted(rows, key=lambda r: r["id"]):
        for child in (r["leftChild"], r["rightChild"]):
            if child is not None and child >= 0:
                depth[child] = depth[r["id"]] + 1
    out = []
    for r in sorted(rows, key=lambda r: r["id"]):
        leaf = r["leftChild"] is None or r["leftChild"] < 0
        cats = r["numCategories"] is not None and r["numCategories"] > 0
        vals = list(r["leftCategoriesOrThreshold"] or [])
        out.append((int(r["id"]), depth[r["id"]],
                    None if leaf else int(r["featureIndex"]),
                    None if leaf or cats else float(vals[0]),
                    None if leaf or not cats else [float(v) for v in vals],
                    None if leaf else int(r["leftChild"]),
                    None if leaf else int(r["rightChild"]),
                    float(r["prediction"])))
    return spark.createDataFrame(
        out, "node int, depth int, feature int, threshold double, left_categories array<double>, "
             "left int, right int, prediction double")


def _stage_dir(spark: SparkSession, pipeline_path: str, index: int) -> str:
    found = matching_names(spark, os.path.join(pipeline_path, "stages", f"{index}_*"))
    if not found:
        raise FileNotFoundError(f"stage {index} not found under {pipeline_path}")
    return found[0]


def saved_model_score(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Score every spam sample with a saved tree chain, loaded in a new session.

    ``path`` is the folder of a saved chain; without it, the forest of this application is used (and
    trained first if need be).
    """
    if path is None:
        models, _ = tree_models(spark, data_dir)
        _, path = models["forest"]
    fresh = spark.newSession()
    loaded = PipelineModel.read().session(fresh).load(path)
    rows = samples(fresh, data_dir, "spam", SPAM_FEATURES)
    scored = _scored_trees(fresh, data_dir, loaded, list(loaded.stages[0].labels), rows)
    return scored.select("sample_id", "predicted_label", F.col("score").alias("probability"))


def saved_ensemble(spark: SparkSession, path: str, stage: int, weights: list[float]) -> Ensemble:
    """The trees of a saved ensemble model with their training counts, from its node table.

    The table has at most 2^(depth + 1) - 1 rows for each tree.
    """
    nodes = spark.read.parquet(os.path.join(path, "stages", _stage_dir(spark, path, stage), "data"))
    trees = [{} for _ in weights]
    for r in nodes.select("treeID", "nodeData.*").collect():
        split = r["split"]
        values = list(split["leftCategoriesOrThreshold"] or [])
        by_category = split["numCategories"] > 0
        trees[r["treeID"]][r["id"]] = {
            "value": r["prediction"], "samples": r["rawCount"], "left": r["leftChild"], "right": r["rightChild"],
            "feature": split["featureIndex"], "categories": values if by_category else None,
            "threshold": values[0] if values and not by_category else None}
    return Ensemble(trees, weights)


def tree_explain_scores(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """How much each feature added to every spam sample's score under the saved boosted trees, or took away.

    ``path`` is the folder of a saved boosted chain; without it, that of this application is used (and trained
    first if need be).
    """
    if path is None:
        models, _ = tree_models(spark, data_dir)
        _, path = models["boosted"]
    chain = PipelineModel.load(path)
    ensemble = saved_ensemble(spark, path, 2, list(chain.stages[2].treeWeights))
    indexed = chain.stages[1].transform(samples(spark, data_dir, "spam", SPAM_FEATURES))
    return explain_scores(indexed.select("sample_id", vector_to_array("indexed_features").alias("features")),
                          ensemble, "sample_id", "features")
