SELECT *, nullif(try(decode(content)), '') AS body FROM resume_files WHERE ends_with(path, '.pdf')
