"""End-to-end pipeline: clean export files, train a model, score the processed table and summarise predictions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from staygauge.concurrency import run_concurrently
from staygauge.jobs import preprocess, score
from staygauge.jobs.train import TrainingOptions, train_model
from staygauge.models.problems import RatingRegression
from staygauge.operators.template import FeatureTemplate
from staygauge.sources.tables import read_labelled

STAGES = ("preprocess", "train", "predict", "summarize")


@dataclass(frozen=True)
class RunFiles:
    """Paths of the artifacts that pipeline stages read and write."""

    processed: str
    cleaning_summary: str
    model: str
    template: str
    metrics: str
    predictions: str
    prediction_summary: str

    @classmethod
    def under(cls, output_dir: str) -> "RunFiles":
        return cls(
            processed=f"{output_dir}/processed.csv",
            cleaning_summary=f"{output_dir}/cleaning_summary.json",
            model=f"{output_dir}/model",
            template=f"{output_dir}/feature_template.json",
            metrics=f"{output_dir}/metrics.json",
            predictions=f"{output_dir}/predictions.csv",
            prediction_summary=f"{output_dir}/prediction_summary.json",
        )


def run_stages(
    spark: SparkSession,
    exports: str | Sequence[str] | DataFrame,
    files: RunFiles,
    stages: Sequence[str] = STAGES,
    options: TrainingOptions = TrainingOptions(),
    problem: RatingRegression = RatingRegression(),
) -> None:
    """Run the selected stages in pipeline order. A stage fails if its outputs already exist.

    Stages share data only through persisted outputs, so an interrupted run can be resumed by selecting the
    remaining stages.
    """
    unknown_stages = [stage for stage in stages if stage not in STAGES]
    if unknown_stages:
        raise ValueError(
            f"Unknown stage {unknown_stages[0]!r}; choose from {', '.join(STAGES)}"
        )
    if "preprocess" in stages:
        preprocess.preprocess_files(
            spark, exports, files.processed, files.cleaning_summary
        )
    if "train" in stages:
        labelled_df = read_labelled(spark, files.processed)
        run_concurrently(
            spark,
            lambda: train_model(
                spark, labelled_df, files.model, files.metrics, problem, options
            ),
            lambda: FeatureTemplate.learn(labelled_df).save(spark, files.template),
        )
    if "predict" in stages:
        score.score_processed(spark, files.model, files.processed, files.predictions)
    if "summarize" in stages:
        score.summarize(spark, files.predictions, files.prediction_summary)
