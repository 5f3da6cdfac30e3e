"""Builders of small captured-page tables for the extraction tests (all text made up)."""

import datetime

from marketmill import schemas

BASE_TIME = datetime.datetime(2026, 3, 1, 9, 0, 0)
INDEX = "https://www.newsline.example/"


def captures(spark, rows):
    """rows: (page_id, task_id, site, url, status_code, html) → a captures DataFrame."""
    data = [
        (pid, task, site, url, status, BASE_TIME + datetime.timedelta(seconds=pid), html)
        for pid, task, site, url, status, html in rows
    ]
    return spark.createDataFrame(data, schemas.CAPTURES)


def article_page(body, head=""):
    return f"<!DOCTYPE html><html><head>{head}</head><body>{body}</body></html>"


def words(n, seed="слово"):
    """A made-up text of exactly n characters."""
    text = (seed + " ") * (n // (len(seed) + 1) + 1)
    return text[:n].rstrip() + "x" * (n - len(text[:n].rstrip()))
