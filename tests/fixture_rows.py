"""Eight hand-checked detection rows as one landed CSV file.

All values are made up for the tests; they exercise repeated rows, NULL positions and keys,
-999 codes in two columns, a quoted satellite name, and a lower-case state code.
"""

import datetime

CSV_LINES = [
    ",ano,mes,data_hora,bioma,sigla_uf,id_municipio,latitude,longitude,satelite,dias_sem_chuva,precipitacao,risco_fogo,potencia_radiativa_fogo",
    "0,2023,8,2023-08-01 17:00:00,Amazônia,PA,1500001,-4.0,-52.0,SAT-A,-999.0,0.0,1.0,10.5",
    "1,2023,8,2023-08-01 17:00:00,Amazônia,PA,1500001,-4.0,-52.0,SAT-A,-999.0,0.0,1.0,10.5",
    "2,2023,8,2023-08-01 17:00:00,Amazônia,PA,1500002,,-55.0,SAT-B,12.0,0.5,-999.0,",
    "3,2023,8,2023-08-03 04:30:00,Cerrado,MT,5100001,-12.0,-56.0,SAT-A,,0.0,0.75,33.0",
    '4,2023,8,2023-08-04 04:30:00,Cerrado,MT,5100001,-13.0,-57.0,"SAT ""C"", night",-999.0,1.25,0.5,8.0',
    "5,2024,1,2024-01-15 16:00:00,Amazônia,PA,1500001,,-50.0,SAT-B,0.0,9.0,0.0,2.5",
    "6,2024,1,2024-01-16 16:00:00,,,,-9.0,-40.0,SAT-A,-999.0,0.0,0.25,1.0",
    "7,2024,2,2024-02-29 12:00:00,Cerrado,mt,5100002,-14.0,-54.0,SAT-A,3.0,,0.5,4.0",
]

LANDED_AT = datetime.datetime(2024, 3, 1, 8, 0, 0)
FILE_NAME = "landing/queimadas/2024/03/01/focos_test.csv"


def landing_lines(spark, lines=CSV_LINES, file_name=FILE_NAME, landed_at=LANDED_AT, first_id=0):
    rows = [(first_id + i, file_name, i + 1, landed_at, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, landed_at timestamp_ntz, line string")


def detections(spark):
    from brasa.sources import landing

    return landing.bronze_rows(landing_lines(spark)).drop("file_name", "line_no", "_c0")
