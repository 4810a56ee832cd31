"""Commit log of numbered version files that list a table's committed data folders."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from platecount.sinks.files import Folder

NO_BATCH = -1


@dataclass(frozen=True)
class Version:
    """A table's layout and data folders as of commit ``number``."""

    schema: dict
    file_format: str
    key: str | None
    buckets: int
    by_month: bool = False
    compression: str | None = None
    number: int = 0
    folders: list[str] = field(default_factory=list)
    batch_id: int = NO_BATCH

    @property
    def row_type(self) -> StructType:
        """The JSON ``schema`` deserialized to a ``StructType``."""
        return StructType.fromJson(self.schema)


class VersionLog:
    """The commit log at ``<table>/versions/<number>.json``. The highest number is current."""

    def __init__(self, spark: SparkSession, table_path: str):
        self.table_path = table_path
        self._folder = Folder(spark, f"{table_path}/versions")

    def latest_number(self) -> int:
        """Return the latest version number, or 0 if nothing has been committed."""
        return max(
            (int(name.removesuffix(".json")) for name in self._folder.names()),
            default=0,
        )

    def current(self) -> Version:
        """Return the latest committed version."""
        number = self.latest_number()
        if number == 0:
            raise FileNotFoundError(f"no table has been written at {self.table_path}")
        return Version(**json.loads(self._folder.read_text(_file_name(number))))

    def commit(
        self, base: Version, folders: list[str], batch_id: int = NO_BATCH
    ) -> None:
        """Commit ``folders`` as the next version. Fails if another commit has followed ``base``."""
        version = replace(
            base,
            number=base.number + 1,
            folders=folders,
            batch_id=max(base.batch_id, batch_id),
        )
        self._folder.create_text(
            _file_name(version.number), json.dumps(asdict(version))
        )


def _file_name(number: int) -> str:
    return f"{number:010d}.json"
