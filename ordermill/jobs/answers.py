"""Batch question answering. Each full result is written to an output folder along with its assumptions."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.analytics.questions import answer_question
from ordermill.analytics.saved_reports import Defaults
from ordermill.analytics.wording import UnclearQuestion
from ordermill.marts.core import Marts
from ordermill.session import run_concurrently
from ordermill.sources import paths, scratch
from ordermill.sources.table import Layout, Table

QUESTIONS = Layout(
    "questions",
    {
        "question_no": "int",
        "question": "string",
        "report": "string",
        "answer_rows": "bigint",
        "top_n": "int",
        "top_n_assumed": "boolean",
        "rows_left_out": "bigint",
        "assumed": "array<string>",
        "asked_back": "string",
    },
)


class AnswerStore:
    """A new output folder containing a ``questions`` table and an ``answer_N`` result for each question number N."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = paths.qualify(spark, root)
        self.questions = Table(spark, self.root, QUESTIONS)

    def answer_all(
        self, questions: Sequence[str], marts: Marts, defaults: Defaults
    ) -> DataFrame:
        """Write all answers and return the ``questions`` table.

        An unclear question gets only a clarification request in ``asked_back`` and does not fail the batch.
        """
        if self.questions.exists():
            raise FileExistsError(f"{self.root} holds answers already.")

        def write_answer(question_no: int, text: str) -> DataFrame:
            row = {"question_no": question_no, "question": text}
            try:
                answer = answer_question(text, marts, defaults)
            except UnclearQuestion as error:
                row |= {"asked_back": str(error)}
            else:
                answer.rows.write.options(**paths.write_options(self.root)).parquet(
                    f"{self.root}/answer_{question_no}"
                )
                row |= vars(answer) | {
                    "answer_rows": self.rows(question_no).count(),
                    "assumed": list(answer.assumed),
                }
            columns = {name: F.lit(row.get(name)) for name in QUESTIONS.schema}
            return self.spark.range(0, 1, 1, 1).withColumns(columns).drop("id")

        with scratch.scope(self.spark):
            summaries = run_concurrently(
                self.spark,
                *(partial(write_answer, *args) for args in enumerate(questions, 1)),
            )
        self.questions.append(
            reduce(DataFrame.unionByName, summaries, self.questions.read()).coalesce(1)
        )
        return self.questions.read()

    def rows(self, question_no: int) -> DataFrame:
        """Read the stored answer to one question."""
        return self.spark.read.parquet(f"{self.root}/answer_{question_no}")

    def transcript(self) -> DataFrame:
        """Left-join ``questions`` to their answer rows as JSON in ``answer``, which is null if there are no rows."""
        questions = self.questions.read()
        answered = questions.filter("answer_rows > 0").select("question_no").collect()
        json_dfs = (
            self.rows(n).selectExpr(
                f"{n} AS question_no", "to_json(struct(*)) AS answer"
            )
            for (n,) in answered
        )
        empty_df = self.spark.sql("SELECT 0 AS question_no, '' AS answer WHERE false")
        return questions.join(
            reduce(DataFrame.union, json_dfs, empty_df), "question_no", "left"
        )
