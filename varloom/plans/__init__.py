"""Jobs: each reads its tables from a data folder, runs operators and writes its stages.

Every job function takes ``(spark, data_dir)`` plus keyword options and returns the
job's result as a DataFrame. Stage tables go to ``out_dir`` when given, else under
the session's shared work folder (``spark.checkpoint.dir``).
"""

from pathlib import Path


def sql_text(name: str) -> str:
    """The SQL that states a job's result; ``{annotated_variants}`` stands for that statement."""
    folder = Path(__file__).parent
    return (folder / f"{name}.sql").read_text().replace("{annotated_variants}", (folder / "annotated_variants.sql").read_text())
