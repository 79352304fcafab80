FROM facts JOIN dim_date USING (date_id)
