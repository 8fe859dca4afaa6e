"""HTML extraction and parsing of stored file bodies on made-up inputs."""

import codecs

import pytest
from pyspark.sql import functions as F

from tablewright.plans.cars import first_listing_per_model, parse_listings, with_rounded_price

# A made-up survey page: a script holding '<table>', a first summary table,
# then the rate table with <br>, a trailing space, a non-breaking space and
# an unclosed <p>.
SURVEY_PAGE = """<html><head><script>var t = "<table><tr><td>x</td></tr></table>";</script></head>
<body><p>intro<table class="summary"><tr><td>Respondents</td><td>10</td></tr></table>
<table><caption>Smokers</caption><thead><tr><th></th><th>2022 (%)</th><th>2020 (%)</th></tr></thead>
<tbody><tr><th scope="row">18–24</th><td>4.2 </td><td>5.2</td></tr>
<tr><th>25–34<br></th><td>15.8</td><td>16.5</td></tr>
<tr><th>75 and\xa0over</th><td>n/a</td><td>1</td></tr>
<tr><th>Total</th><td>8.4</td><td>13.9</td></tr></tbody></table></body></html>"""

# A made-up fact sheet: unclosed <li>, a footnote inside an item, four
# card-body blocks.
FACT_PAGE = """<html><body><div class="card-body"><p>text</div>
<div class="card card-body"><ul><li><a href="#">Overview</a></ul></div>
<div class="card-body bg"><ul><li>About 10 adult men (9.5%)<sup>1</sup><li>About 8 adult women (7.7%)</ul></div>
<div class="card-body"><ul><li>Nearly 5 adults aged 18–24 years (4.9%)</li>
<li>About 8 adults aged 65 years and older (8.3%)</li><li>Children (n/a)</li></ul></div></body></html>"""


def test_car_bodies_all_formats(spark):
    # made-up listing files
    files = spark.createDataFrame([
        ("a.csv", "csv", 'car_model,year_of_manufacture,price,fuel\n"Elquin, Sport",1999,10580.0109,Petrol\n'
                         '9776,,2178.125,CNG\nLika S,2017,,Electric'),
        ("b.json", "json", '{"car_model": "Kaancai Élan", "year_of_manufacture": 2019, "price": 8196.3532}\n'
                           '{"car_model": "9776", "year_of_manufacture": 2000, "price": 1.005, "fuel": "Diesel"}\n'),
        ("c.xml", "xml", "<root>\n  <row><car_model>R &amp; D</car_model><price>3.5</price><fuel>CNG</fuel></row>\n"
                         "  <row><car_model>Lika S</car_model><year_of_manufacture>2001</year_of_manufacture>"
                         "<price>1</price><fuel>Petrol</fuel></row>\n</root>"),
    ], "file_name string, file_format string, body string")
    listings = with_rounded_price(parse_listings(files))
    got = sorted((r.file_name, r._pos, r.car_model, r.year_of_manufacture, r.price, r.fuel) for r in listings.collect())
    assert got == [
        ("a.csv", 0, "Elquin, Sport", 1999, 10580.01, "Petrol"), ("a.csv", 1, "9776", None, 2178.12, "CNG"),
        ("a.csv", 2, "Lika S", 2017, None, "Electric"),
        ("b.json", 0, "Kaancai Élan", 2019, 8196.35, None), ("b.json", 1, "9776", 2000, 1.0, "Diesel"),
        ("c.xml", 0, "R & D", None, 3.5, "CNG"), ("c.xml", 1, "Lika S", 2001, 1.0, "Petrol")]
    firsts = {r.car_model: (r.year_of_manufacture, r.price) for r in first_listing_per_model(listings).collect()}
    assert firsts["9776"] == (None, 2178.12) and firsts["Lika S"] == (2017, None) and len(firsts) == 5
