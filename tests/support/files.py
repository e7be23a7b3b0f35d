"""Helpers for asserting that a job neither reads nor rewrites specific files."""

from contextlib import contextmanager


@contextmanager
def unreadable(files):
    """Temporarily zero-fill ``files`` so parsing them fails, and assert that none is rewritten."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents, "there must be files to watch"
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        assert file.read_bytes() == bytes(len(content))
        file.write_bytes(content)
