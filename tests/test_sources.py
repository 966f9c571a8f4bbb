"""CSV exports in, sinks out, and the up-front missing-input check."""

from __future__ import annotations

import glob
import json
import os

import pytest

from kirana.plans import batch

# A small made-up export in the shop's own column names, with a byte-order mark.
EXPORT = (
    "﻿Order_ID,Customer_ID,Product_ID,Order_Date,Quantity,Total_Amount,Payment_Mode,Rating\n"
    "O1,C1,P1,2024-06-01,2,100.5,UPI,4\n"
    "O2,C1,P1, 2024-06-02 ,1,20,COD,\n"
    "O3,,P2,2024-06-03,1,30,UPI,5\n"
    "O4,C2,P2,03-06-2024,1,40,UPI,\n"
    "O5,C2,P2,2024-06-05,1,,UPI,\n"
    "O1,C1,P1,2024-06-01,2,100.5,UPI,4\n"
)


def test_exports_are_read_by_their_own_headers(spark, tmp_path):
    # made-up exports: other names, case and order of columns, and a quoted record over three lines
    (tmp_path / "a.csv").write_text('\ufeffOrder_ID,Customer_ID,Order_Date,Quantity,Total_Amount,Payment_Mode,Review_Text\n'
                                    'O1, C1 ,2024-06-01,2,1234567.25,UPI,"said ""fine"",\nC:\\new\n\nपुणे"\nO2,C2,2024-02-30,,,,""\n',
                                    encoding="utf-8")
    (tmp_path / "b.csv").write_text("payment method,SALES,order_date,product_id,customer_id,order_id\nCOD,5.5, 2024-06-02 ,P1,C3,O3\n", encoding="utf-8")
    expected = [("O1", " C1 ", None, "2024-06-01", 2, 1234567.25, "UPI", None, 'said "fine",\nC:\\new\n\nपुणे'),
                ("O2", "C2", None, None, None, None, None, None, None),
                ("O3", "C3", "P1", "2024-06-02", None, 5.5, "COD", None, None)]
    for order in (["a.csv", "b.csv"], ["b.csv", "a.csv"]):
        orders = batch.load_sales_exports(spark, [str(tmp_path / name) for name in order], str(tmp_path / f"out-{order[0]}"))
        found = [tuple(str(v) if hasattr(v, "isoformat") else v for v in row) for row in orders.collect()]
        assert sorted(found) == expected
    (tmp_path / "c.csv").write_text("Order_ID,Customer_ID,Total_Amount\nO1,C1,5\n", encoding="utf-8")
    with pytest.raises(ValueError, match="order_date.*payment_mode.*Customer_ID"):
        batch.load_sales_exports(spark, [str(tmp_path / "a.csv"), str(tmp_path / "c.csv")], str(tmp_path / "none"))
    assert not os.path.exists(tmp_path / "none")
