SELECT line_no, verdict, period FROM factor_file_fields
