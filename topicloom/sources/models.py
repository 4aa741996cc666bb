"""Save and load topic models with their vocabulary and text settings."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.text import TermRule
from topicloom.model import TOPICS_SCHEMA, AnyModel, PartitionedModel, TopicModel
from topicloom.operators.terms import Tokenizer
from topicloom.sources.files import HadoopPath, VersionedFolder

_MODEL_TABLE_SCHEMAS = {
    "topics": TOPICS_SCHEMA,
    "vocabulary": "term_id int, term string",
    "terms": "term_id int, term string, topic_masses array<double>",
    "stopwords": "word string",
}
_SETTINGS_FILE = "settings.json"


def save_model(model: AnyModel, folder: VersionedFolder, label: str = "") -> None:
    """Save the model as the folder's current version, leaving earlier versions unchanged."""
    stopwords = model.tokenizer.stopwords
    if stopwords is None:
        stopwords = model.spark.createDataFrame([], _MODEL_TABLE_SCHEMAS["stopwords"])
    settings = {
        "term_rule": model.tokenizer.rule.value,
        "keep_letters": model.keep_letters,
    }
    if isinstance(model, PartitionedModel):
        tables, settings["alpha"] = {"terms": model.terms}, model.alpha
    else:
        tables = {"topics": model.topics, "vocabulary": model.vocabulary}
    with folder.new_version(label=label) as path:
        for name, table in {**tables, "stopwords": stopwords}.items():
            table.write.parquet(f"{path}/{name}")
        HadoopPath(model.spark, f"{path}/{_SETTINGS_FILE}").create_file(
            json.dumps(settings)
        )


def load_model(folder: VersionedFolder) -> AnyModel:
    """Load the latest committed model. Its dimensions are validated before it is used for scoring."""
    spark, (path,) = folder.spark, folder.current_paths()
    entries = set(HadoopPath(spark, path).names())
    names = (
        ["stopwords", "terms"]
        if "terms" in entries
        else ["stopwords", "topics", "vocabulary"]
    )
    if missing := {*names, _SETTINGS_FILE} - entries:
        raise FileNotFoundError(
            f"the model in {path} lacks {', '.join(sorted(missing))}"
        )
    settings = json.loads(HadoopPath(spark, f"{path}/{_SETTINGS_FILE}").read_text())
    stopwords, *tables = (
        spark.read.schema(_MODEL_TABLE_SCHEMAS[name]).parquet(f"{path}/{name}")
        for name in names
    )
    text_settings = (
        Tokenizer(stopwords, TermRule(settings["term_rule"])),
        settings["keep_letters"],
    )
    if "terms" in names:
        return PartitionedModel(*tables, tuple(settings["alpha"]), *text_settings)
    return TopicModel(*tables, *text_settings)


def read_mllib_topics(spark: SparkSession, path: str) -> DataFrame:
    """Read the topics of a ``LocalLDAModel`` saved by Spark's RDD-based MLlib.

    The saved model has no vocabulary, so the caller must supply one.
    """
    alpha = spark.read.json(f"{path}/metadata").first()["docConcentration"]
    topics = spark.read.schema(
        "topic struct<values: array<double>>, index int"
    ).parquet(f"{path}/data")
    return topics.select(
        F.col("index").cast("long").alias("topic_id"),
        F.lit(alpha)[F.col("index")].cast("double").alias("alpha"),
        F.col("topic.values").alias("weights"),
    )
