"""Access the Spark session's storage from Python tasks.

Spark's writers cannot write exact bytes to a given file name, so uploads use Arrow file systems. Arrow ignores the
Hadoop configuration and by default would write to the public endpoint even when Spark reads from a custom one.
"""

from collections.abc import Callable
from urllib.parse import urlparse

from pyarrow.fs import FileSystem, S3FileSystem
from pyspark.sql import SparkSession

from tillworks.sources import files


def open_filesystem(spark: SparkSession, folder: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for an existing folder, using Spark's endpoint and credentials."""
    uri = files.get_physical_uri(spark, folder)
    parsed_uri = urlparse(uri)
    if parsed_uri.scheme != "s3a":
        return FileSystem.from_uri(uri)
    _, path = files.resolve_hadoop_path(spark, folder)
    filesystem = S3FileSystem(
        **build_s3_options(files.get_hadoop_conf(spark).get, parsed_uri.netloc)
    )
    return filesystem, parsed_uri.netloc + path.toUri().getPath()


def build_s3_options(
    get_conf: Callable[[str], str | None], bucket: str
) -> dict[str, str | bool]:
    """Translate Hadoop's `fs.s3a.*` settings into Arrow options. Per-bucket settings override global ones."""

    def get_s3a_setting(name: str) -> str | None:
        return get_conf(f"fs.s3a.bucket.{bucket}.{name}") or get_conf(f"fs.s3a.{name}")

    options = {
        "endpoint_override": get_s3a_setting("endpoint"),
        "region": get_s3a_setting("endpoint.region"),
        "access_key": get_s3a_setting("access.key"),
        "secret_key": get_s3a_setting("secret.key"),
        "session_token": get_s3a_setting("session.token"),
        "role_arn": get_s3a_setting("assumed.role.arn"),
        "scheme": get_s3a_setting("connection.ssl.enabled") == "false" and "http",
        "force_virtual_addressing": bool(get_s3a_setting("endpoint"))
        and get_s3a_setting("path.style.access") != "true",
    }
    return {name: value for name, value in options.items() if value}
