"""End-to-end jobs over a dataset folder.

Every public function here takes ``(spark, data_dir)``, where ``data_dir``
holds the flow tables as ``<name>.parquet``, runs one job on Spark and
returns its result as a DataFrame. Jobs that write tables, models or stream
checkpoints do so under the session's shared checkpoint folder.
"""

from importlib import resources


def reference_sql() -> dict[str, str]:
    """SQL that states what each job returns, for checking the jobs against
    another engine: ``{job name: query}``, read from the ``.sql`` files that
    sit beside the job modules. The queries use the table names as views."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
