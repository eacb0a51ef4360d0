from storemetrics.cli import main

main()
