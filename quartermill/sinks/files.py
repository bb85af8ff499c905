"""Writing whole files from tasks."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from quartermill.session import register_pickle_by_value
from quartermill.storage import absolute_uri, stage


@contextmanager
def whole_file(file_system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """A stream to a file that gets its name only when it is whole, so a lost or repeated task leaves no torn file."""
    folder = posixpath.dirname(path)
    draft = f"{folder}/.draft-{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(draft, compression=None) as file:
        yield file
    file_system.move(draft, path)


def write_files(files: DataFrame, directory: str) -> DataFrame:
    """Store each row's ``file_content`` at its ``relative_path`` and return the rows without their bytes."""
    root_uri = absolute_uri(files.sparkSession, directory)

    def write_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            for path, content in zip(
                batch.column("relative_path").to_pylist(), batch.column("file_content")
            ):
                if ".." in path.split("/"):
                    raise ValueError(f"{path} would lie outside the target directory")
                with whole_file(file_system, f"{root}/{path}") as file:
                    file.write(content.as_buffer())
            yield batch.drop_columns("file_content")

    register_pickle_by_value()
    return stage(
        files.mapInArrow(write_each, files.drop("file_content").schema), "written-files"
    )


def archive_files(manifest: DataFrame, directory: str, archive: str) -> None:
    """Keep the files at the manifest's ``relative_path`` values in ``archive`` instead of ``directory``."""
    root_uri, archive_uri = (
        absolute_uri(manifest.sparkSession, folder) for folder in (directory, archive)
    )

    def move_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (file_system, root), (_, target) = map(
            fs.FileSystem.from_uri, (root_uri, archive_uri)
        )
        for batch in batches:
            for path in batch.column("relative_path").to_pylist():
                # An earlier attempt of this task may have moved it.
                if file_system.get_file_info(f"{root}/{path}").is_file:
                    file_system.create_dir(posixpath.dirname(f"{target}/{path}"))
                    file_system.move(f"{root}/{path}", f"{target}/{path}")
            yield batch

    register_pickle_by_value()
    manifest.mapInArrow(move_each, manifest.schema).write.format("noop").mode(
        "append"
    ).save()
