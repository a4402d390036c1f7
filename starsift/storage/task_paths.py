"""Resolve Hadoop URIs to PyArrow file systems inside Spark tasks."""

from pyarrow.fs import FileSystem

from starsift.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Map Hadoop URI schemes to their PyArrow equivalents where they differ.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a percent-encoded Hadoop URI."""
    scheme, colon, rest = uri.partition(":")
    return FileSystem.from_uri(
        _SCHEME_ALIASES.get(scheme.lower(), scheme) + colon + rest
    )
