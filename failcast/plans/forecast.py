"""The whole forecast as a resumable run of stages.

Stages, in dependency order: labelled profiles, key-reuse audit,
correlation ranking, time split, models and manifests, unlabelled
profiles, scores, predictions. Each stage output lives in the run folder
and is published atomically; a restarted run reads every complete stage
back instead of recomputing it, so a stop at any point leaves no
half-written or duplicated output.

The run folder is derived from the inputs (paths, sizes and modification
times of the four tables), the settings and the package version, so any job
asking for the same forecast over the same data reuses the same finished
stages.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failcast import __version__, config
from failcast.operators import audits, correlation, models, predictions, profiles, splits
from failcast.plans import tables
from failcast.sources import store

log = logging.getLogger("failcast")

INPUTS = ("telemetry", "judge_telemetry", "required_ids", "split_ranges")


def _fingerprint(spark: SparkSession, data_dir: str, extra: dict) -> str:
    fs_parts = []
    for name in INPUTS:
        path = f"{data_dir}/{name}.parquet"
        fs, jpath, _ = store.hadoop_fs(spark, path)
        if fs.exists(jpath):
            files = fs.listFiles(jpath, True)
            while files.hasNext():
                st = files.next()
                fs_parts.append((str(st.getPath()), st.getLen(), st.getModificationTime()))
    blob = json.dumps({"inputs": sorted(fs_parts), "settings": extra, "version": __version__}, sort_keys=True, default=str)
    return hashlib.sha1(blob.encode()).hexdigest()[:16]


class ForecastRun:
    """Stage outputs of one forecast over one folder of input tables."""

    #: The models that this process fitted last, as fitting returned them, with what identifies their run.
    _last_fitted: tuple[object, list[models.ClusterModel]] = (None, [])

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        run_dir: str | None = None,
        pct: float | None = None,
        params: models.BoostParams = models.BoostParams(),
        settings: config.ForecastSettings = config.ForecastSettings(),
    ):
        """``run_dir`` holds the stages of any number of runs; ``pct`` stands for ``settings.window_pct``."""
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings if pct is None else replace(settings, window_pct=pct)
        self.pct = self.settings.window_pct
        self.params = params
        runs = run_dir or f"{store.work_root(spark)}/failcast/runs"
        # Runs that differ in the models' settings only share profiles and splits.
        unused = self.settings.unused_inputs
        self.root = f"{runs}/{_fingerprint(spark, data_dir, asdict(replace(self.settings, unused_inputs=())))}"
        self.model_root = f"{self.root}/model-{hashlib.sha1(repr((params, unused)).encode()).hexdigest()[:16]}"

    # ------------------------------------------------------------ stages

    def _publish_attempt(self, attempt: str, path: str) -> None:
        """Publish a filled folder, unless another run over the same data has finished this stage meanwhile."""
        try:
            store.publish_folder(self.spark, attempt, path)
        except FileExistsError:
            if not store.is_complete(self.spark, path):
                raise

    def _stage(self, name: str, build, partition_by: tuple[str, ...] = (), root: str | None = None) -> DataFrame:
        path = f"{root or self.root}/{name}"
        if not store.is_complete(self.spark, path):
            log.info("stage %s: building", name)
            try:
                store.publish(self.spark, build(), path, partition_by)
            except FileExistsError:
                # Another run over the same data may have finished this stage meanwhile.
                if not store.is_complete(self.spark, path):
                    raise
        else:
            log.info("stage %s: complete, reused", name)
        return self.spark.read.parquet(path)

    def ranges(self) -> DataFrame:
        return tables.split_ranges(self.spark, self.data_dir)

    def clusters(self) -> list[str]:
        rows = self.ranges().select("cluster").collect()  # one row per configured cluster
        return [r["cluster"] for r in rows]

    def labelled_profiles(self) -> DataFrame:
        cols = profiles.profile_columns(True, self.settings.signals, self.settings.aggregates)
        return self._stage(
            "labelled_profiles",
            lambda: profiles.labelled_profiles(tables.labelled_readings(self.spark, self.data_dir), self.pct, self.settings),
            ("cluster",),
        ).select(*cols)

    def key_reuse_audit(self) -> DataFrame:
        audit = self._stage("key_reuse_audit", lambda: audits.key_reuse_audit(tables.labelled_readings(self.spark, self.data_dir)))
        audits.warn_unsafe_keys(audit.collect())  # one row per cluster
        return audit

    def correlation_ranking(self) -> DataFrame:
        return self._stage("correlation_ranking", lambda: correlation.correlation_study(self.labelled_profiles()))

    def split_parts(self) -> DataFrame:
        def build():
            ranges = self.ranges()
            splits.check_ranges(ranges.collect())  # one row per cluster
            return splits.assign_parts(self.labelled_profiles(), ranges, self.settings.min_trusted_val_rows, self.settings.holdout_days)

        return self._stage("split_parts", build, ("cluster",))

    def backtest_parts(self, folds: int, days: int) -> DataFrame:
        """The training and validation rows of every backtest fold."""
        return self._stage(
            f"backtest-{folds}x{days}", lambda: splits.backtest_parts(self.labelled_profiles(), self.ranges(), folds, days), ("fold", "cluster")
        )

    def split(self) -> DataFrame:
        return self.split_parts().where(F.col("part").isin("train", "val")).withColumnRenamed("part", "split")

    def model_inputs(self) -> list[str]:
        """The profile columns that the models see, in profile order."""
        inputs = profiles.model_feature_columns(self.settings.signals, self.settings.aggregates)
        if unknown := set(self.settings.unused_inputs) - set(inputs):
            raise ValueError(f"not among the model inputs: {sorted(unknown)}")
        return [c for c in inputs if c not in self.settings.unused_inputs]

    def fitted_models(self) -> list[models.ClusterModel]:
        """The models in memory, never reread from disk; fitted unless this process fitted them last."""
        run = self.spark.sparkContext.applicationId, self.model_root
        last, fitted = ForecastRun._last_fitted
        if last != run:
            split = self.split()
            splits.warn_health(splits.validation_health(split, self.ranges()).collect())  # one row per cluster
            fitted = models.train_and_evaluate(split, self.clusters(), self.params, self.model_inputs())
            ForecastRun._last_fitted = run, fitted
        return fitted

    def models(self) -> dict[str, models.ClusterModel]:
        """Fitted models per cluster, trained once and published with their manifests."""
        path = f"{self.model_root}/models"
        if not store.is_complete(self.spark, path):
            attempt = f"{path}.attempt-{uuid.uuid4().hex[:12]}"
            models.save_models(self.spark, self.fitted_models(), attempt)
            self._publish_attempt(attempt, path)
        return models.load_models(self.spark, path)

    def manifest(self) -> DataFrame:
        self.models()
        return self.spark.read.schema(models.MANIFEST_SCHEMA).json(f"{self.model_root}/models/manifest")

    def unlabelled_profiles(self) -> DataFrame:
        cols = profiles.profile_columns(False, self.settings.signals, self.settings.aggregates)
        return self._stage(
            "unlabelled_profiles",
            lambda: profiles.unlabelled_profiles(tables.scoring_readings(self.spark, self.data_dir), self.pct, self.settings),
            ("cluster",),
        ).select(*cols)

    def scores(self) -> DataFrame:
        return self._stage("scores", lambda: models.score_profiles(self.unlabelled_profiles(), self.models()), root=self.model_root)

    def base_rates(self) -> DataFrame:
        return splits.base_rate(self.split(), self.ranges())

    def predictions(self) -> DataFrame:
        """Exactly one probability per distinct required id, checked before it is stored."""

        def build():
            required = tables.required_ids(self.spark, self.data_dir)
            assembled = predictions.assemble_predictions(required, self.scores(), self.base_rates())
            return assembled

        path = f"{self.model_root}/predictions"
        if not store.is_complete(self.spark, path):
            # Written once into an attempt folder, checked there, then published by rename.
            attempt = f"{path}.attempt-{uuid.uuid4().hex[:12]}"
            build().write.mode("errorifexists").parquet(attempt)
            staged = self.spark.read.parquet(attempt)
            required = tables.required_ids(self.spark, self.data_dir)
            check = predictions.coverage_check(required, staged).collect()  # one row per cluster
            predictions.require_full_coverage(check)
            nulls = staged.where(F.col("failure_probability").isNull()).count()
            if nulls:
                raise RuntimeError(f"{nulls} required ids have no probability (cluster without training rows)")
            usage = staged.groupBy("cluster").agg(
                F.count_if(F.col("origin") == "model").alias("n_model"),
                F.count_if(F.col("origin") == "fallback").alias("n_fallback"),
            )
            predictions.report_usage(usage.collect())  # one row per cluster
            self._publish_attempt(attempt, path)
        return self.spark.read.parquet(path)

    def prediction_file(self) -> str:
        """The final CSV (header ``row_id,failure_probability``), written once."""
        path = f"{self.model_root}/predictions.csv"
        if not store.exists(self.spark, path):
            store.write_single_csv(self.spark, self.predictions().select("row_id", "failure_probability"), path)
        return path

    def run(self) -> DataFrame:
        """Every stage in dependency order; returns the final predictions."""
        self.labelled_profiles()
        self.key_reuse_audit()
        self.correlation_ranking()
        self.split_parts()
        self.models()
        self.unlabelled_profiles()
        self.scores()
        self.prediction_file()
        return self.predictions().select("row_id", "failure_probability")
