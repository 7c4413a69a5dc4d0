"""Export files: CSV bytes and the empty-catalogue guard."""

import datetime as dt
import glob
import os
import tempfile

import pytest

from shelfwatch.plans import reports


def catalog(spark, rows):
    # Made-up catalogue rows for the export tests.
    return spark.createDataFrame(
        rows,
        "title string, entry_id long, current_price double, rating int, availability string, last_updated timestamp",
    )


def out_dir(spark):
    base = spark.sparkContext.getCheckpointDir().replace("file:", "")
    return os.path.join(tempfile.mkdtemp(prefix="export-", dir=base), "csv")


def test_catalog_csv_bytes(spark):
    t = dt.datetime(2024, 1, 15, 6, 0, 59)
    rows = [
        ("Zeta", 3, 5.0, 2, None, t),
        ('Say "hi", Bob', 1, 2.675, 3, "In stock", t),
        ("Émile", 2, 1234.5, 0, "", t),
        ("Alpha", 4, 0.125, None, "Out of stock", t),
    ]
    d = out_dir(spark)
    reports.write_catalog_csv(catalog(spark, rows), d)
    parts = sorted(glob.glob(os.path.join(d, "part-*.csv")))
    data = b"".join(open(p, "rb").read() for p in parts)
    header = "﻿Título,Precio (£),Rating,Disponibilidad,Última actualización\r\n".encode("utf-8")
    assert open(parts[0], "rb").read().startswith(header)
    body = data.replace(header, b"").decode("utf-8")
    assert body == (
        "Alpha,0.12,,Out of stock,2024-01-15 06:00\r\n"
        '"Say ""hi"", Bob",2.67,3,In stock,2024-01-15 06:00\r\n'
        "Zeta,5.00,2,,2024-01-15 06:00\r\n"
        "Émile,1234.50,0,,2024-01-15 06:00\r\n"
    )
    back = reports.read_catalog_csv(spark, d).orderBy("position").collect()
    assert [(r.position, r.titulo, r.precio, r.disponibilidad) for r in back] == [
        (1, "Alpha", "0.12", "Out of stock"),
        (2, 'Say "hi", Bob', "2.67", "In stock"),
        (3, "Zeta", "5.00", ""),
        (4, "Émile", "1234.50", ""),
    ]


def test_empty_catalogue_is_refused_and_writes_nothing(spark):
    d = out_dir(spark)
    with pytest.raises(reports.EmptyCatalogError):
        reports.write_catalog_csv(catalog(spark, []), d)
    assert not os.path.exists(d)


def test_large_prices_are_measured_in_plain_decimals(spark):
    from shelfwatch.operators.reports import column_widths

    report = spark.createDataFrame([("t", 123456789.12, 4, "a", "b")], "titulo string, precio double, rating int, disponibilidad string, ultima_actualizacion string")
    widths = [r.width for r in column_widths(report).collect()]
    assert widths[1] == 14
