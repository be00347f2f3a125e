from padron.cli import main

main()
