FROM (
    VALUES
        ('Call', 'call'),
        ('Chat', 'chat'),
        ('Email', 'email'),
        ('Issue Resolution', 'issue_resolution')
) AS family (channel_name, folder)
