import pytest

from rxgap.sources.locations import to_arrow_uri, resolve_filesystem


# The bucket and host names are placeholders.
@pytest.mark.parametrize(
    ("location", "uri"),
    [
        ("s3a://bucket/crawl 1/a.gz", "s3://bucket/crawl%201/a.gz"),
        ("s3n://bucket/s3a:", "s3://bucket/s3a:"),
        ("hdfs://user@host:8020/100%#?", "hdfs://user@host:8020/100%25%23%3F"),
    ],
)
def test_converts_locations_to_pyarrow_uris(location, uri):
    assert to_arrow_uri(location) == uri


def test_resolves_path_with_reserved_characters(tmp_path):
    (tmp_path / "a %20#é").write_bytes(b"found")
    file_system, path = resolve_filesystem(f"file:{tmp_path}/a %20#é")
    assert file_system.open_input_file(path).read() == b"found"
