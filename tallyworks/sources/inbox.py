"""A landing folder for incoming files, with a persistent file index."""

import re
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.files import exists, list_matching_names, write_lines
from tallyworks.sources.tables import empty_dataframe

PATHS_PER_INDEX_ENTRY = 1_000


def read_path_list(
    spark: SparkSession, folder: str, recursive: bool = True
) -> DataFrame:
    """Read the lines of a text file, or a folder of them, into a ``path`` column. Empty if the input is missing."""
    if not exists(spark, folder):
        return empty_dataframe(spark, "path string")
    return spark.read.schema("path string").text(folder, recursiveFileLookup=recursive)


@dataclass(frozen=True)
class Inbox:
    """A landing ``folder`` whose files are each recorded once in ``index``, by relative path.

    Streams read the index instead of the folder. Index entries are small text files timestamped at registration,
    so a stream only has to track recent entries and still picks up late files or files with old modification times.
    """

    spark: SparkSession
    folder: str
    index: str

    def register(
        self,
        subfolders: Iterable[str] = ("",),
        before: Callable[[list[str]], None] | None = None,
    ) -> None:
        """Index new files, listing only the given subfolders. Only one process may register at a time.

        ``before`` is called with the new paths before they are indexed. If it fails, the next call
        discovers the same files again.
        """
        new_by_subfolder = {
            subfolder: self._new_names(subfolder) for subfolder in subfolders
        }
        if before and (
            new_names := [name for names in new_by_subfolder.values() for name in names]
        ):
            before(new_names)
        for subfolder, names in new_by_subfolder.items():
            for start in range(0, len(names), PATHS_PER_INDEX_ENTRY):
                entry_path = f"{self.index}/{subfolder}/{uuid.uuid4().hex}.txt"
                write_lines(
                    self.spark, entry_path, names[start : start + PATHS_PER_INDEX_ENTRY]
                )

    def names(self) -> DataFrame:
        """Return the relative ``path`` of every indexed file."""
        return read_path_list(self.spark, self.index)

    def locate(self, names: Iterable[str]) -> list[str]:
        """Return full paths, escaping glob characters in the names so that Spark reads them literally."""
        return [
            self.folder + "/" + re.sub(r"[][{}*?\\]", r"\\\g<0>", name)
            for name in names
        ]

    def _new_names(self, subfolder: str) -> list[str]:
        listed_names = list_matching_names(
            self.spark, f"{self.folder}/{subfolder}", "[!_.]*"
        )
        indexed_rows = read_path_list(
            self.spark, f"{self.index}/{subfolder}", recursive=False
        ).collect()
        return sorted(
            {f"{subfolder}/{name}".lstrip("/") for name in listed_names}
            - {row.path for row in indexed_rows}
        )
