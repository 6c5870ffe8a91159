"""The input tables and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shortlist.sources.storage import application_folder, exists, fingerprint

# Values of action_type.
APPLY, VIEW, LIKE = 1, 2, 3

# Values of retrieved_lists.retriever: the two-tower model and the matrix factorization model.
TOWER, FACTOR = RETRIEVERS = ("tower", "factor")

# Values of retrieved_lists.phase: generated with the user's target session held out, or from the full log.
TRAINING, APPLICATION = "training", "application"

# Dimension of the vectors in user_factors and vacancy_factors.
STORED_FACTOR_DIM = 64

SESSION_TABLES = ("train_sessions", "test_sessions")

_SESSIONS_SCHEMA = (
    "session_id string, user_id string, vacancy_id array<string>, action_type array<int>, "
    "action_dt array<timestamp_ntz>"
)
SCHEMAS = {
    "train_sessions": _SESSIONS_SCHEMA,
    "test_sessions": _SESSIONS_SCHEMA,
    "vacancies": (
        "vacancy_id string, name string, company_id string, description string, key_skills array<string>, "
        "compensation_from bigint, compensation_to bigint, currency_code string, area_id string, "
        "region_id string, employment string, work_schedule string, work_experience string"
    ),
    "action_feed": (
        "event_id bigint, user_id string, vacancy_id string, action_type int, action_dt timestamp_ntz, "
        "received_at timestamp_ntz"
    ),
    "retrieved_lists": (
        "user_id string, retriever string, phase string, vacancy_id array<string>, distance array<float>"
    ),
    "past_predictions": "user_id string, model_version int, predictions array<string>",
    "user_factors": "user_id string, factors array<float>",
    "vacancy_factors": "vacancy_id string, factors array<float>",
    "training_metrics": (
        "run_id bigint, epoch int, step bigint, train_loss double, val_loss_epoch double, val_accuracy double"
    ),
}

# Optional derived table that jobs use when it exists: the output of `session_log_table`.
_DERIVED_SCHEMAS = {"session_log": f"{_SESSIONS_SCHEMA}, session_end timestamp_ntz"}


@dataclass(frozen=True)
class Tables:
    """Reader for the tables in `data_dir`. Each is a Parquet file or directory named `<table>.parquet`.

    `data_dir` may be a comma-separated list of directories. A table is read from the first one that contains it.
    """

    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> str:
        *candidates, fallback = (
            f"{directory.rstrip('/')}/{table}.parquet"
            for directory in str(self.data_dir).split(",")
        )
        return next((path for path in candidates if exists(self.spark, path)), fallback)

    def has(self, table: str) -> bool:
        return exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema((SCHEMAS | _DERIVED_SCHEMAS)[table]).parquet(
            self.path(table)
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, oldest file first."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source requires a plain path to be a directory; a glob pattern also matches a single file.
        parent_dir, _, name = self.path(table).rpartition("/")
        return reader.parquet(f"{parent_dir}/{{{name}}}")

    def session_rows(self) -> DataFrame:
        """Return the union of both raw session tables, including duplicates."""
        return self.read("train_sessions").unionByName(self.read("test_sessions"))

    def test_users(self) -> DataFrame:
        """Return the distinct users to generate recommendations for."""
        return self.read("test_sessions").select("user_id").distinct()

    def retrieved(self, phase: str, retriever: str | None = None) -> DataFrame:
        """Return the retrieved lists for `phase`, optionally filtered by `retriever`."""
        lists_df = self.read("retrieved_lists").filter(f"phase = '{phase}'")
        return lists_df.filter(f"retriever = '{retriever}'") if retriever else lists_df

    def fingerprint(self, *tables: str) -> str:
        """Return a digest that changes whenever any of `tables` changes."""
        return fingerprint(self.spark, map(self.path, tables))

    def model_folder(self, model: str, *tables: str) -> str:
        """Return the default model directory, shared by an application's jobs until `tables` change."""
        return f"{application_folder(self.spark)}/{model}-{self.fingerprint(*tables)}"
