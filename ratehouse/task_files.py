"""Direct file I/O from Spark tasks, for file names that Spark's writers cannot produce."""

import sys
import uuid
from collections.abc import Iterable
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Hadoop location to an Arrow filesystem and a path within it."""
    return fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )


def write_file_atomically(location: str, chunks: Iterable[bytes]) -> None:
    """Write to a hidden temporary file and rename it, so readers never see a partial file."""
    filesystem, path = resolve_filesystem(location)
    folder, _, name = path.rpartition("/")
    filesystem.create_dir(folder)
    temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}.open"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for chunk in chunks:
            file.write(chunk)
    filesystem.move(temp_path, path)
