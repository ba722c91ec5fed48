SELECT period, numbers[1] / 100 AS mkt_rf, numbers[2] / 100 AS smb, numbers[3] / 100 AS hml,
       numbers[4] / 100 AS rf
FROM factor_file_fields WHERE verdict = 'kept'
