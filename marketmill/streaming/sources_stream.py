"""The source table kept current while captures of new hosts arrive."""

from __future__ import annotations

from marketmill import schemas
from marketmill.plans.ingest import add_new_sources
from marketmill.streaming.common import read_stream, run_available


def stream_register_sources(spark, captures_path: str, root: str, out: str, checkpoint: str,
                            max_files: int | None = None, once: bool = True):
    """Append a source to ``<out>/sources`` when a capture's site root is seen for the first time.

    Known roots are looked up in the table itself, so a root that comes again in a later batch, in
    a repeated one or after a restart keeps the id it got first.
    """
    stream = read_stream(spark, captures_path, schemas.CAPTURES, max_files).select("url")
    return run_available(stream, lambda batch, _: add_new_sources(batch, root, out), checkpoint, once=once, name="sources")
